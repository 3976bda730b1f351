"""Relations between pages: what else to read, and where a broken link should lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators.ingest import ALL_PARSED_LINES_SQL, PARSED_LINES_SQL

PAGE_EXTENSIONS = ["html", "htm", ""]


def page_readers(log: DataFrame) -> DataFrame:
    """Each page with each host that read it (status 200), once, without query strings."""
    page = F.substring_index("path", "?", 1)
    return (
        log.where((F.col("status") == 200) & clf.file_extension("path").isin(PAGE_EXTENSIONS))
        .select("host", page.alias("page"))
        .where("page != ''")
        .distinct()
    )


def page_recommendations(reads: DataFrame, k: int = 5, min_common: int = 5) -> DataFrame:
    """For every page, the ``k`` pages whose readers overlap most with its own.

    ``reads`` comes from :func:`page_readers`; store it first, as it is read
    several times.
    The score is the Jaccard similarity of the two pages' sets of hosts. Pages with
    fewer than ``min_common`` readers can't qualify and are left out before pairs
    are counted.

    A crawler that reads the whole site would give all pairs of pages. So the
    ``min_common - 1`` hosts with most pages take no part in the join: a pair that
    qualifies has another reader besides them. Each page remembers which of them
    read it, and they are added to the pairs that the others gave.
    """
    busiest = (
        reads.groupBy("host").count().orderBy(F.desc("count"), "host").limit(min(min_common - 1, 62))
        .agg(F.sort_array(F.collect_list("host")).alias("hosts"))
        .select(F.posexplode("hosts").alias("place", "host"))
        .select("host", F.pow(F.lit(2), "place").cast("long").alias("crawler"))
    )
    marked = reads.join(F.broadcast(busiest), "host", "left")
    readers = marked.groupBy("page").agg(
        F.count(F.lit(1)).alias("readers"), F.coalesce(F.sum("crawler"), F.lit(0)).alias("crawlers")
    )
    others = marked.where("crawler is null").join(readers.where(F.col("readers") >= min_common), "page")
    one, other = (
        others.select("host", F.struct("page", "readers", "crawlers").alias(name)) for name in ("one", "other")
    )
    crawled = F.bit_count(F.col("one.crawlers").bitwiseAND(F.col("other.crawlers")))
    pairs = (
        one.join(other, "host")
        .where(F.col("one.page") < F.col("other.page"))
        .groupBy("one", "other")
        .agg(F.count(F.lit(1)).alias("met"))
        .select("one", "other", (F.col("met") + crawled).alias("common"))
        .where(F.col("common") >= min_common)
    )
    union = F.col("one.readers") + F.col("other.readers") - F.col("common")

    def direction(page, recommended):
        return F.struct(
            F.col(page).alias("page"),
            F.col(recommended).alias("recommended"),
            F.col("common"),
            (F.col("common") / union).alias("score"),
        )

    scored = pairs.select(
        F.inline(F.array(direction("one.page", "other.page"), direction("other.page", "one.page")))
    )
    rank = F.row_number().over(Window.partitionBy("page").orderBy(F.desc("score"), "recommended"))
    return (
        scored.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("page", "rank", "recommended", "common", "score")
    )


def path_outcomes(log: DataFrame) -> DataFrame:
    """Per path, its successful requests (status 200-399) and its 404s."""
    return log.groupBy("path").agg(
        F.count_if(F.col("status").between(200, 399)).alias("served"),
        F.count_if(F.col("status") == 404).alias("requests"),
    )


def _segment_bounds(length, pieces, index):
    """Start and length of one of ``pieces`` nearly equal parts of a text."""
    start = F.floor(length * index / pieces)
    return start, F.floor(length * (index + 1) / pieces) - start


def not_found_redirects(outcomes: DataFrame, max_distance: int = 3) -> DataFrame:
    """For every missing path, the existing path that was most likely meant.

    ``outcomes`` comes from :func:`path_outcomes`. The target is the existing
    path at the smallest edit distance, ignoring case, up to ``max_distance``
    and a quarter of the missing path's length; NULL without such a path. Ties
    go to the more requested path.

    Paths are not compared all with all. If ``d`` edits turn a text cut into
    ``d + 1`` segments into another, one segment is untouched and occurs in
    the other, moved by the edits before it. So missing paths are joined with
    existing ones on equal segments, and only those pairs are compared.
    """
    text = F.lower("path")
    best = F.struct(-F.col("served"), F.col("path"))
    existing = (
        outcomes.where("served > 0 AND path != ''")
        .groupBy(text.alias("existing"))
        .agg(F.min(best).alias("target"))
    )
    missing = outcomes.where("served = 0 AND requests > 0 AND path != ''")

    def edits(length):
        return F.least(F.lit(max_distance), F.floor(length / 4))

    length = F.length("missing")
    start, size = _segment_bounds(F.col("length"), F.col("edits") + 1, F.col("segment"))
    keys = ["length", "segment", "part"]
    cut = (
        missing.select(text.alias("missing"))
        .distinct()
        .select("missing", length.alias("length"), edits(length).alias("edits"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("segment"))
        .select("missing", "edits", "length", "segment", F.substring("missing", start + 1, size).alias("part"))
    )
    # The missing text is ``grown`` characters shorter than the existing one
    # and the segment lies ``moved`` characters further on in the latter.
    span = range(-max_distance, max_distance + 1)
    moves = [(g, m) for g in span for m in span if abs(m) + abs(g - m) <= max_distance]
    move = F.explode(
        F.array(*[F.struct(F.lit(g).alias("grown"), F.lit(m).alias("moved")) for g, m in moves])
    )
    placed = (
        existing.select("existing", "target", move.alias("move"))
        .select("existing", "target", "move.*", (F.length("existing") - F.col("move.grown")).alias("length"))
        .where("length > 0")
        .withColumn("edits", edits(F.col("length")))
        .where(F.abs("moved") + F.abs(F.col("grown") - F.col("moved")) <= F.col("edits"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("segment"))
        .withColumn("from", start + F.col("moved"))
        .where((F.col("from") >= 0) & (F.col("from") + size <= F.length("existing")))
        .select("existing", "target", "length", "segment", F.substring("existing", F.col("from") + 1, size).alias("part"))
    )
    distance = F.levenshtein("missing", "existing", max_distance)
    near = (
        cut.join(placed, keys)
        .select("missing", "edits", "target", distance.alias("distance"))
        .where(F.col("distance").between(0, F.col("edits")))
        .groupBy("missing")
        .agg(F.min(F.struct("distance", "target")).alias("near"))
    )
    return missing.join(near, F.lower("path") == F.col("missing"), "left").select(
        "path", "requests", F.col("near.target.path").alias("target"), F.col("near.distance").alias("distance")
    )


# Reference SQL (DuckDB).
PAGE_RECOMMENDATIONS_SQL = ALL_PARSED_LINES_SQL + r"""
, pages AS (
  SELECT DISTINCT host, split_part(path, '?', 1) AS page FROM log
  WHERE status = 200 AND split_part(path, '?', 1) != ''
    AND lower(regexp_extract(regexp_extract(split_part(path, '?', 1), '[^/]*$'), '\.([^.]*)$', 1)) IN ('', 'html', 'htm')
), readers AS (SELECT page, count(*) AS readers FROM pages GROUP BY page),
pairs AS (
  SELECT a.page, b.page AS recommended, count(*) AS common
  FROM pages a JOIN pages b ON a.host = b.host AND a.page != b.page GROUP BY 1, 2 HAVING count(*) >= 5
), scored AS (
  SELECT p.page, recommended, common, common / (a.readers + b.readers - common) AS score
  FROM pairs p JOIN readers a ON a.page = p.page JOIN readers b ON b.page = recommended
)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY score DESC, recommended) AS INTEGER) AS rank,
       recommended, common, score
FROM scored QUALIFY rank <= 5
"""

NOT_FOUND_REDIRECTS_SQL = PARSED_LINES_SQL + """
, outcomes AS (
  SELECT path, count(*) FILTER (WHERE status BETWEEN 200 AND 399) AS served,
         count(*) FILTER (WHERE status = 404) AS requests
  FROM log WHERE path != '' GROUP BY path
), missing AS (SELECT path, requests FROM outcomes WHERE served = 0 AND requests > 0),
near AS (
  SELECT m.path, e.path AS target, e.served, levenshtein(lower(m.path), lower(e.path)) AS distance
  FROM missing m JOIN outcomes e
    ON e.served > 0 AND abs(length(m.path) - length(e.path)) <= least(3, length(m.path) // 4)
   AND levenshtein(lower(m.path), lower(e.path)) <= least(3, length(m.path) // 4)
), best AS (
  SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY path ORDER BY distance, served DESC, target) = 1
)
SELECT m.path, requests, target, CAST(distance AS INTEGER) AS distance FROM missing m LEFT JOIN best USING (path)
"""
