"""Corpus operators on documents, against plain versions on small made-up texts."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from logscope.llm import lines, mixing, packing, personal_data, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, size string, fingerprint string, row string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 9))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=words))


LONG = "\n".join(prose(40) for _ in range(300))
# Made up for the tests: prose, near copies, odd spaces, empty and NULL texts,
# repeated rows, NULL ids, and columns named like the operators' own.
TEXTS = [
    *[prose(60) for _ in range(12)], LONG, LONG + " end", "", None, " \n\t ", "One\x0btwo\x0cthree\r\n\nfour  five",
    "naïve café 😀 " * 30, "a" * 5000, "# $ % & |" * 30, "same words again and again here now " * 20,
]
ROWS = [(i, text, ["en", "de", None][i % 3], ["a", "b", "ü", None][i % 4], "x", "y", "z") for i, text in enumerate(TEXTS)]
ROWS += [ROWS[3], ROWS[3], (None, TEXTS[4], "en", "a", None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1), (1, None), (None, 0)], "doc_id long, quality int")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_whole_rows_survive_every_filter(docs, empty, labels):
    steps = [
        mixing.mix_sources, lines.drop_repeated_lines, simhash.drop_near_duplicates,
        lambda table: quality.keep_good_documents(table, labels),
    ]
    for step in steps:
        assert step(docs).columns == docs.columns
        assert step(empty).count() == 0


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, prose(5 + i % 7), None, ["a", "b", "c", None][min(i % 9, 3)], "", "", "") for i in range(4000)]
    table = spark.createDataFrame(rows, SCHEMA)
    report = mixing.mix_report(table).toPandas()
    assert report["size"].tolist() == [len(words(text)) for text in table.toPandas().text]
    by_source = report.groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert by_source.target.sum() == pytest.approx(1.5 * report["size"].sum())
    assert (by_source.target <= 2 * by_source["size"] + 1e-6).all()
    assert np.allclose(by_source.taken, by_source.target, rtol=0.1)
    assert (report.taken <= 2 * report["size"]).all()
    taken = dict(zip(report.doc_id, report.copies))
    mixed = Counter(row.doc_id for row in mixing.mix_sources(table.repartition(5)).select("doc_id").collect())
    assert mixed == {doc_id: copies for doc_id, copies in taken.items() if copies}


def test_capped_targets_go_to_the_others_by_weight(spark):
    sizes = {"a": 100, "b": 1000, "c": 100}
    rows = [(0, "w " * size, None, source, "", "", "") for source, size in sizes.items()]
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == pytest.approx({"a": 200, "b": 1400, "c": 200})


def plain_fingerprint(text: str | None) -> int:
    own = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], bits: int) -> list[int]:
    group = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_equals_the_plain_version(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    expected = {row[0]: plain_fingerprint(row[1]) for row in ROWS if row[0] is not None}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows if r.doc_id is not None} == expected
    groups = plain_groups(list(expected.values()), 2)
    assert {r.doc_id: r["first"].doc_id for r in rows if r.doc_id is not None} == dict(zip(expected, groups))
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(groups))


def test_vantage_point_tree_finds_all_links(spark, monkeypatch):
    # Small shards and leaves, so that the tree has several levels, and
    # chains of fingerprints that cross its boundaries.
    for name, value in (("SAMPLE", 256), ("SHARD", 100), ("LEAF", 32)):
        monkeypatch.setattr(simhash, name, value)
    prints = [RANDOM.getrandbits(64) for _ in range(500)]
    for _ in range(700):
        prints.append(RANDOM.choice(prints) ^ 1 << RANDOM.randrange(64) ^ 1 << RANDOM.randrange(64))
    prints = sorted(set(prints))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "fingerprint long")
    place = {value: i for i, (value,) in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in simhash.fingerprint_links(table, 2).collect():
        old, new = group[place[a]], group[place[b]]
        group = [new if g == old else g for g in group]
    expected = plain_groups(prints, 2)
    assert len(set(zip(group, expected))) == len(set(group)) == len(set(expected))


def plain_repeats(own: list[str]) -> int:
    windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
    count = Counter(windows)
    return len({j for i, window in enumerate(windows) if count[window] > 1 for j in range(i, i + 8)})


def labelled_spans(draw: random.Random) -> list[tuple[str, str, str, bool]]:
    """Made-up words before a span, the span, its kind, and whether it is personal."""
    def some(letters: str, count: int) -> str:
        return "".join(draw.choices(letters, k=count))

    name, digits, code = some("abcdefghij", 6), "23456789", "ABCDEFGHJKLMNPQR23456789"
    phone = f"{some(digits, 3)}-{some(digits, 3)}-{some(digits, 4)}"
    return [
        ("it was", "AKIA" + some(code, 16), "secret", True),
        ("and then", f"password: {some('abcdef', 5)}{some(digits, 4)}", "secret", True),
        ("fixed in commit", some("0123456789abcdef", 40), "secret", False),
        ("the md5 is", some("0123456789abcdef", 32), "secret", False),
        ("set", "password: changeme", "secret", False),
        ("she said the", "secret: nothing", "secret", False),
        ("you can call", phone, "local_phone", True),
        ("ask for Jo at", f"({phone[:3]}) {phone[4:]}", "local_phone", True),
        ("see order no", phone, "local_phone", False),
        ("this is version", phone.replace("-", "."), "local_phone", False),
        ("ask", f"{name} [at] example [dot] com", "spelled_email", True),
        ("write to", f"{name} (at) gmail.com", "spelled_email", True),
        ("a score of", f"{name} [at] 12.50", "spelled_email", False),
    ]


def test_uncertain_kinds_are_told_apart(spark):
    draw, rows, truth = random.Random(6), [], {}
    for i in range(60):
        text = f"Mail {prose(1)}@example.org from 10.0.{i}.1 or +1 212 555 01{i:02d} first.\n"
        for before, span, kind, personal in labelled_spans(draw):
            text += f"{prose(12)} {before} "
            truth[i, kind, len(text)] = personal
            text += f"{span} {prose(12)}\n"
        rows.append((i, text, None, None, None, None, None))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    reported = {(row.doc_id, span.kind, span.start) for row in found for span in row.spans if span.kind in personal_data.UNCERTAIN}
    for kind in personal_data.UNCERTAIN:
        real = {key for key, personal in truth.items() if personal and key[1] == kind}
        own = {key for key in reported if key[1] == kind}
        assert len(own & real) >= 0.9 * len(real), (kind, "recall", len(own & real), len(real))
        assert len(own & real) >= 0.9 * len(own), (kind, "precision", len(own & real), len(own))


def test_quality_measures_equal_the_plain_version(docs, labels):
    rows = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect() if r.doc_id is not None}
    for doc_id, text in enumerate(TEXTS):
        own, row = words(text), rows[doc_id]
        held = [line for line in (text or "").split("\n") if words(line)]
        expected = (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(held) - len(set(held)),
            plain_repeats(own),
        )
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        failed = len(own) < 20 or 100 * expected[4] > 30 * len(own)
        assert row.base_failed == failed and row.kept <= (not failed)


def test_cutoffs_keep_the_promised_share_of_good_documents(spark):
    def text(good: bool) -> str:
        return prose(40) if good else " ".join(word + "###" for word in prose(40).split())

    rows = [(i, text(i % 5 > 0), "en", "a", "", "", "") for i in range(4000)]
    table = spark.createDataFrame(rows, SCHEMA)
    labelled = table.where("doc_id < 2000").select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("quality"))
    held_out = quality.judge_quality(table, labelled).where("doc_id >= 2000").toPandas()
    good = held_out.doc_id % 5 > 0
    assert held_out.kept[good].mean() >= 0.95 and held_out.kept[~good].mean() < 0.05
    unlabelled = quality.judge_quality(table, labelled.limit(0))
    assert unlabelled.where("not kept and not base_failed").count() == 0


def test_a_hundred_good_labels_are_enough(spark):
    # Made up: four languages with 100 good and 10 bad labelled documents, one with too few.
    def text(good: bool) -> str:
        return prose(40) if good else " ".join(word + "##" for word in prose(40).split())

    langs = ["en", "de", "fr", None] * 110 + ["es"] * 30
    rows = [(i, text(i // 4 % 11 > 0), lang, "", "", "", "") for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, SCHEMA)
    labelled = table.select("doc_id", (F.floor(F.col("doc_id") / 4) % 11 > 0).cast("int").alias("quality"))
    kept = {row.doc_id: row.kept for row in quality.judge_quality(table, labelled).collect()}
    assert kept == {i: lang == "es" or i // 4 % 11 > 0 for i, lang in enumerate(langs)}


def test_rejected_good_documents_stay_within_the_limit():
    # Labels drawn at random from a known law, so that the true share of good documents lost is known.
    generator, cutoffs, chance, failures = np.random.default_rng(3), {"a": (3.0, 2.0, 1.0), "b": (3.0, 2.0, 1.0)}, 0.05, 0
    passed = [0.01, 0.02, 0.04, 0.93]  # chance to pass 0, 1, 2 or all cutoffs of a rule
    for _ in range(400):
        good = pd.DataFrame({name: generator.choice(4, 300, p=passed) for name in cutoffs}).assign(quality=1)
        bad = pd.DataFrame({name: generator.choice(4, 100) for name in cutoffs}).assign(quality=0)
        counts = pd.concat([good, bad]).value_counts().rename("docs").reset_index()
        kept = 1.0
        for name, step in quality._safe_step(counts, cutoffs, 0.05, chance).items():
            kept *= 1 - (sum(passed[: step + 1]) if step is not None else 0)
        failures += 1 - kept > 0.05
    assert failures <= 400 * chance + 3 * (400 * chance) ** 0.5


def test_binomial_test_is_exact():
    assert quality.binomial_at_most(2, 10, 0.3) == pytest.approx(0.3827827864)
    assert quality.binomial_at_most(10, 10, 0.3) == 1.0


def test_similar_lines_stay_once(spark):
    base = [prose(30) for _ in range(40)]
    near = [line.replace(line.split()[9], "changed", 1) for line in base]
    rows = [
        (1, "\n".join(base), "", "", "", "", ""), (2, "\n".join([*near, "", "short one", "x " * 5 + "new line here"]), "", "", "", "", ""),
        (3, base[0], "", "", "", "", ""), (4, "short one", "", "", "", "", ""), (5, None, "", "", "", "", ""),
    ]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: rows[0][1], 2: "\nshort one\nx x x x x new line here", 3: "", 4: "", 5: None}


def test_repeated_lines_of_few_words_stay_once(spark):
    # Made up: a notice, an address, Chinese without spaces, and lines below eight characters.
    repeated = ["All rights reserved.", "https://example.org/a/long/path?with=parameters", "这一行没有空格但是重复出现"]
    short = ["", "七个字的一行吧", "Yes."]
    rows = [(i, "\n".join([*repeated, *short]), "", "", "", "", "") for i in range(3)]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: rows[0][1], 1: "\n".join(short), 2: "\n".join(short)}


@pytest.mark.parametrize("block", [1000, 7])
def test_lines_near_the_limit_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(lines, "BLOCK", block)
    # Made-up lines, each changed in a few places, so that similarities lie around 0.8.
    texts = []
    for _ in range(40):
        own = list(prose(12))
        for _ in range(6):
            texts.append("".join(own))
            own[RANDOM.randrange(len(own))] = RANDOM.choice("qrstuvw")
    table = spark.createDataFrame([(i, text, "", "", "", "", "") for i, text in enumerate(texts)], SCHEMA)
    shingles = [{text[i : i + 8] for i in range(len(text) - 7)} for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    kept = {r.doc_id for r in lines.drop_repeated_lines(table).collect() if r.text}
    expected = {i for i, g in enumerate(group) if i == g}
    assert expected <= kept and len(kept) <= 1.02 * len(expected)


def test_large_groups_of_lines_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 10)
    line = prose(60)
    near = [f"{line} {i}" for i in range(95)]
    table = spark.createDataFrame([(i, text, "", "", "", "", "") for i, text in enumerate(near)], SCHEMA)
    kept = [r.text for r in lines.drop_repeated_lines(table).collect() if r.text]
    assert kept == [near[0]]


def test_bands_travel_in_packs():
    texts = [prose(30) for _ in range(300)]
    bands = lines.line_bands([*texts, texts[0] + "."])
    numbers = np.append(np.arange(301), 7)  # the last row repeats a line
    starts = np.arange(0, 302 * lines.BANDS + 1, lines.BANDS, dtype=np.int32)
    held = pa.ListArray.from_arrays(starts, np.vstack([bands, bands[7:8]]).ravel())
    batch = pa.RecordBatch.from_arrays([pa.array(numbers), held], names=["line", "bands"])
    packs = pa.Table.from_batches(lines._packed_bands(iter([batch, batch])))
    assert packs.num_rows < bands.size
    found = set()
    for share in set(packs["share"].to_pylist()):
        own = lines._shared_bands(packs.filter(pc.equal(packs["share"], share))).to_pydict()
        found |= set(zip(own["line"], own["band"]))
    owners = {}
    for line, own in enumerate(bands.tolist()):
        for band in own:
            owners.setdefault(band, set()).add(line)
    assert found == {(line, band) for band, own in owners.items() if len(own) > 1 for line in own} != set()


def test_comparing_long_lines_takes_less_than_comparing_sets_of_text():
    texts = [prose(70) for _ in range(100)]
    texts += [f"{text} again" for text in texts]
    block = pd.DataFrame({"band": 1, "low": 0, "high": 0, "line": range(200), "text": texts})
    start = time.process_time()
    links = pd.concat(lines._similar(iter([block])))
    spent = time.process_time() - start

    start = time.process_time()
    shingles = [frozenset(text[i : i + 8] for i in range(len(text) - 7)) for text in texts]
    common = {(i, j): len(shingles[i] & shingles[j]) for i in range(200) for j in range(i)}
    pairs = [(i, j) for (i, j), n in common.items() if n >= 0.8 * (len(shingles[i]) + len(shingles[j]) - n)]
    plain = time.process_time() - start
    assert {frozenset(link) for link in zip(links["a"], links["b"])} == {frozenset(pair) for pair in pairs}
    assert len(pairs) == 100 and spent < plain / 3


def tokenizer_file(name: str) -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_tokens_are_those_of_the_tokenizer(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(docs, ranks, length=256).toPandas()
    expected = Counter()
    for row in ROWS:
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        for start, size in packing.pieces_of(len(ids), 256):
            expected[start, zlib.crc32(np.array(ids[start : start + size], "<u4").tobytes())] += 1
    assert Counter((r.start, zlib.crc32(r.tokens)) for r in pieces.itertuples()) == expected
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (held.offset + held.length).tolist()
        assert held.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty, ranks).count() == 0


def test_special_tokens_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    special = packing.special_tokens(tokenizer_file("byte_bpe_50k.json"))
    mark = "<|endoftext|>"
    texts = [mark, f"in{mark}side a word", f"line\n{mark}\nline", f" {mark} {mark}{mark}", "<|endoftext", "none"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(table, tokenizer_file("byte_bpe_50k.tiktoken"), special=special).collect()
    found = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in pieces}
    assert found == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}


def test_the_fullest_sequence_closes_first():
    places = packing.OpenSequences(10, 2)
    assert [places.place(size) for size in (6, 3, 8, 7, 2, 3)] == [(0, 0), (0, 6), (1, 0), (2, 0), (1, 8), (2, 7)]


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple]:
    digits = lambda match: re.sub("[^0-9]", "", match)
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(part) < 256 for part in m.split(".")),
        "card": lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)),
        "phone": lambda m: 8 <= len(digits(m)) <= 15,
    }
    return [(k, m.start(), m.end()) for k, p in PATTERNS for m in re.finditer(p, text or "") if checks[k](m[0])]


def test_certain_personal_data_equals_the_plain_version(spark, empty):
    # All addresses, numbers and secrets here are made up for the test.
    texts = [
        "a@b.c_d@e.f x@y ü@a.b 😀 é a.b@c.d.e. a%b@c-d.e-.f-", "1.2.3.4.5.6.7.8 999.1.1.1 0255.0.0.00001 1.2.3",
        "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (2) 3.4-5678 +1- +49 30 1234567 12+12 3456 78)", None, "",
        "a" * 20000 + "@ " + "1" * 20000 + ".1.1", "login: password=abc123def456 and then token = \"0f3a9c7b1d2e4f60\"",
    ]
    table = spark.createDataFrame([(i, text, "", "", "", "", "") for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    for i, text in enumerate(texts):
        assert [tuple(span) for span in found[i].certain] == plain_spans(text)
        assert found[i].spans[: len(found[i].certain)] == found[i].certain
    assert [texts[7][s.start : s.end] for s in found[7].spans] == ["password=abc123def456", 'token = "0f3a9c7b1d2e4f60"']
    assert personal_data.find_personal_data(empty).count() == 0
