"""Find personal data and secrets in texts by weak supervision.

Patterns propose spans. Those of the certain kinds (e-mail, IP address, card
and phone number) are checked by rule and always reported. For the other kinds
no labels exist, so three labelers vote on every proposed span: one on its
form, one on known words that are in it or name it (a gazetteer), and one on the
words before it.
Expectation-maximisation estimates how reliable each labeler is, and the
resulting probabilities train a logistic regression over the spans' features,
which decides on the uncertain kinds.

Everything is built from SQL functions. Texts are read once; what follows works
on the spans, and the models on one row per combination of votes and features.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.frames import stored

# The patterns never step back into what they have read, so that they take
# linear time on texts without spaces too.
_NAME = "[A-Za-z0-9._%+-]"
_NEW_NAME = rf"(?:\G|(?<!{_NAME})){_NAME}++"

#: Certain kinds, in the order in which they are reported.
CERTAIN = {
    "email": rf"{_NEW_NAME}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds on which the classifier decides.
UNCERTAIN = {
    "secret": (
        r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+"
        r"|(?:[Pp]assword|passwd|[Ss]ecret|[Tt]oken|api_?key)\x20?[=:]\x20?[\"']?[^\s\"']{6,}+[\"']?"
        r"|(?<![0-9A-Za-z])[0-9a-f]{32,64}+(?![0-9A-Za-z])"
    ),
    "local_phone": r"(?<![0-9(+])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
    "spelled_email": (
        rf"{_NEW_NAME}\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++"
        r"(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]++)++"
    ),
}
KINDS = [*CERTAIN, *UNCERTAIN]

_SPAN = "struct<kind:int,start:int,end:int,match:string,before:string>"
#: Characters before a span that count as its context.
CONTEXT = 40

#: What a well-formed span of each uncertain kind looks like. Bare hexadecimal
#: digits are no better formed as a secret than as a checksum.
FORMS = {
    "secret": r"^(?:AKIA|ASIA|gh[pousr]_|xox)|[=:]\x20?[\"']?(?=\S*[0-9])(?=\S*[A-Za-z])\S{6,}",
    "local_phone": r"^(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[.-][0-9]{4}$",
    "spelled_email": r"(?:\.|[\])]\x20?)[A-Za-z]{2,}$",
}

#: Words that speak for personal data or a secret, and against it. Those of
#: ``OTHER_THINGS`` name what follows them at once.
KNOWN = r"^(?:AKIA|ASIA|gh[pousr]_|xox)|(?:@|[\])]\x20?)(?:gmail|yahoo|hotmail|outlook|gmx)\b"
OTHER_THINGS = r"(?i)\b(?:order no|version|isbn|serial|commit|sha-?(?:1|256)|md5|checksum|digest)\W{0,3}(?:is\W{1,3})?$"
DUMMY = r"(?i)changeme|x{4}|0{6}|123456|placeholder|your[_-]"
CONTEXT_FOR = r"(?i)password|passwd|secret|token|key|login|phone|call|tel\b|mobile|mail|contact|write to"
CONTEXT_AGAINST = r"(?i)sha-?(?:1|256)|md5|commit|checksum|digest|isbn|version|order no"

VOTES = ["form_vote", "gazetteer_vote", "context_vote"]


def _located(kind: str, pattern: str, text: Column, matches: Column) -> Column:
    """Leftmost non-overlapping matches with their places in code points."""
    nothing = F.expr(f"cast(array() AS array<{_SPAN}>)")
    parts = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"),
            part["match"].alias("match"), F.right(part["gap"], F.lit(CONTEXT)).alias("before"),
        )
        more = F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
        return F.when(part["match"].isNull(), done).otherwise(more)

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(nothing)


def _luhn(digits: Column) -> Column:
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(place % 2 == 1, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def _holds(span: Column) -> Column:
    """Whether a span of a certain kind passes that kind's check."""
    digits = F.regexp_replace(span["match"], "[^0-9]", "")
    size = F.length(digits)
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    checks = {
        "email": F.lit(True),
        "ip": span["match"].rlike(rf"^{byte}(?:\.{byte}){{3}}$"),
        "card": F.when(size.between(16, 19), _luhn(digits)).otherwise(False),
        "phone": size.between(8, 15),
    }
    passed = F.lit(False)
    for kind, check in checks.items():
        passed = F.when(span["kind"] == KINDS.index(kind), check).otherwise(passed)
    return passed


def _judged(span: Column) -> Column:
    """The span's place, the labelers' votes and the classifier's features."""
    match, before = span["match"], span["before"]
    certain = span["kind"] < len(CERTAIN)
    mixed = match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    keyed = match.rlike(r"[=:]")
    formed = _holds(span)
    for kind, form in FORMS.items():
        formed = F.when(span["kind"] == KINDS.index(kind), match.rlike(form)).otherwise(formed)

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return F.struct(
        span["kind"].alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        (certain & _holds(span)).alias("certain"),
        F.when(formed, 1).otherwise(-1).alias("form_vote"),
        vote(match.rlike(KNOWN), match.rlike(DUMMY) | before.rlike(OTHER_THINGS)).alias("gazetteer_vote"),
        vote(before.rlike(CONTEXT_FOR), before.rlike(CONTEXT_AGAINST)).alias("context_vote"),
        mixed.cast("int").alias("mixed"),
        keyed.cast("int").alias("keyed"),
        match.rlike("[A-Z]").cast("int").alias("capitals"),
        (F.length(match) >= 20).cast("int").alias("long"),
        before.rlike(CONTEXT_FOR).cast("int").alias("named"),
        formed.cast("int").alias("formed"),
        (before.rlike(CONTEXT_AGAINST) | match.rlike(DUMMY)).cast("int").alias("doubtful"),
        *[(span["kind"] == KINDS.index(kind)).cast("int").alias(f"is_{kind}") for kind in UNCERTAIN],
    )


FEATURES = ["mixed", "keyed", "capitals", "long", "named", "formed", "doubtful", *[f"is_{kind}" for kind in UNCERTAIN]]


def label_spans(patterns: DataFrame, rounds: int = 20) -> Column:
    """Probability that a span is personal, by EM over the labelers' votes.

    ``patterns`` has the votes and how often they occur together, ``spans``.
    Votes are taken as independent given the truth. Each round is one
    aggregation to the sums that the next round's estimates need; the rounds
    end early once the number of personal spans settles.
    """
    cases = list(product((-1, 0, 1), repeat=len(VOTES)))
    place = sum((F.col(vote) + 1) * 3 ** (len(VOTES) - 1 - i) for i, vote in enumerate(VOTES))

    def chance(odds: list[float]) -> Column:
        return F.get(F.lit([1 / (1 + math.exp(-x)) for x in odds]), place)

    odds, before = [float(sum(case)) for case in cases], -1.0
    for _ in range(rounds):
        yes, every = F.col("spans") * chance(odds), F.col("spans")
        sums = {("yes", None, None): F.sum(yes), ("all", None, None): F.sum(every)}
        for vote, value in product(VOTES, (-1, 0, 1)):
            cast = F.col(vote) == value
            sums["yes", vote, value] = F.sum(F.when(cast, yes).otherwise(0))
            sums["all", vote, value] = F.sum(F.when(cast, every).otherwise(0))
        found = dict(zip(sums, (float(x or 0) for x in patterns.agg(*sums.values()).first())))
        personal, total = found["yes", None, None], found["all", None, None]
        if abs(personal - before) <= 1e-3 * total:
            break
        before = personal

        def weight(vote: str, value: int) -> float:
            # One vote in favour of the labeler being right keeps the two
            # classes from changing places.
            of_yes = (found["yes", vote, value] + 1 + (value > 0)) / (personal + 4)
            of_no = (found["all", vote, value] - found["yes", vote, value] + 1 + (value < 0)) / (total - personal + 4)
            return math.log(of_yes / of_no)

        prior = math.log((personal + 1) / (total - personal + 1))
        odds = [prior + sum(map(weight, VOTES, case)) for case in cases]
    return chance(odds)


def train_span_classifier(patterns: DataFrame) -> dict[str, float]:
    """Weights by feature (and ``bias``) of a logistic regression on EM's labels."""
    labelled = patterns.withColumn("chance", label_spans(patterns))
    sides = (1.0, F.col("chance")), (0.0, 1 - F.col("chance"))
    rows, others = (
        labelled.select(*FEATURES, F.lit(label).alias("label"), (F.col("spans") * share).alias("weight"))
        for label, share in sides
    )
    rows = rows.union(others)
    if rows.isEmpty():
        return {"bias": -1.0}
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(vectors)
    return {"bias": float(model.intercept), **dict(zip(FEATURES, map(float, model.coefficients)))}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, certain, spans``.

    Both are arrays of ``kind, start, end`` in code points (end exclusive),
    ordered by kind as in ``KINDS`` and start. ``certain`` has the spans of the
    certain kinds; ``spans`` adds those that the classifier accepts and that
    don't overlap them. A NULL or empty text has none, repeated rows get equal
    results, and an empty table stays empty.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = CERTAIN | UNCERTAIN
    matched = docs.select(
        "doc_id", text.alias("text"),
        *[F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"{kind}_matches") for kind, pattern in patterns.items()],
    )
    located = F.concat(*[_located(kind, pattern, F.col("text"), F.col(f"{kind}_matches")) for kind, pattern in patterns.items()])
    found = stored(matched.select("doc_id", F.transform(located, _judged).alias("found")), "personal-data")

    each = found.select(F.explode("found").alias("span")).select("span.*")
    weights = train_span_classifier(
        stored(each.groupBy(*VOTES, *FEATURES).agg(F.count("*").alias("spans")), "span-votes")
    )

    def accepted(span: Column) -> Column:
        score = sum((span[name] * weights.get(name, 0.0) for name in FEATURES), F.lit(weights["bias"]))
        crossing = F.exists("certain", lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))
        return (span["kind"] >= len(CERTAIN)) & (score > 0) & ~crossing

    def plain(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.transform(spans, lambda x: F.struct(F.get(names, x["kind"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))

    split = found.withColumn("certain", F.filter("found", lambda span: span["certain"]))
    return split.select(
        "doc_id",
        plain(F.col("certain")).alias("certain"),
        plain(F.concat("certain", F.filter("found", accepted))).alias("spans"),
    )
