"""Patterns behind the paths of a site, such as ``/docs/{name}.html``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.sources.storage import stored

#: Where more different segments than this meet, the rare ones are names.
MOST_SEGMENTS = 30
#: A segment is rare when fewer than this share of the paths (in percent) have it.
LEAST_PERCENT = 3


def cut_path_requests(log: DataFrame) -> DataFrame:
    """``path, requests``: each path, without its query string, and its log rows."""
    path = F.substring_index("path", "?", 1)
    return log.groupBy(path.alias("path")).agg(F.count(F.lit(1)).alias("requests"))


def path_templates(
    paths: DataFrame, most_segments: int = MOST_SEGMENTS, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """Paths and requests of each template.

    ``paths`` comes from :func:`cut_path_requests`. Paths are walked from left to
    right, one segment (between ``/``) at a time. Those with the same template so
    far meet. If they go on with more than ``most_segments`` different segments,
    each segment that fewer than ``least_percent`` of them have becomes
    ``{name}``, followed by its own text from the last dot on.

    Paths that meet no more than ``most_segments`` others can't change any more
    and leave the walk, so it ends long before the deepest path does.
    """
    walking = stored(paths.select(F.lit(None).cast("string").alias("template"), F.col("path").alias("rest"), "requests"), "paths")
    done = []
    while not walking.isEmpty():
        segment = F.substring_index("rest", "/", 1)
        walking = walking.withColumn("segment", segment)
        same = F.col("template").eqNullSafe(F.col("met_template"))
        segments = stored(walking.groupBy("template", "segment").agg(F.count("*").alias("paths")), "path-segments")
        met = segments.groupBy(F.col("template").alias("met_template")).agg(
            F.count("*").alias("different"), F.sum("paths").alias("met")
        )
        # At most one row for every `most_segments` paths. A template has less
        # than 100 / least_percent segments that aren't rare.
        met = stored(met.where(F.col("met") > most_segments), "path-meetings")
        common = (
            segments.join(met.where(F.col("different") > most_segments), same)
            .where(F.col("paths") * 100 >= F.col("met") * least_percent)
            .groupBy("met_template")
            .agg(F.collect_list("segment").alias("common"))
        )
        met = stored(
            met.join(common.withColumnRenamed("met_template", "common_template"),
                     F.col("met_template").eqNullSafe(F.col("common_template")), "left")
            .select("met_template", (F.col("different") > most_segments).alias("crowded"), "common"),
            "path-names",
        )
        name = F.concat(
            F.lit("{name}"),
            F.when(F.instr("segment", ".") > 0, F.concat(F.lit("."), F.substring_index("segment", ".", -1))).otherwise(""),
        )
        rare = F.col("crowded") & ~F.coalesce(F.array_contains("common", F.col("segment")), F.lit(False))
        further = F.concat_ws("/", "template", F.when(rare, name).otherwise(F.col("segment")))
        left = F.when(F.instr("rest", "/") > 0, F.substring(F.col("rest"), F.length("segment") + 2, F.lit(2147483647)))
        moved = stored(
            walking.join(met, same, "left").select(
                F.when(F.col("crowded").isNull(), F.concat_ws("/", "template", "rest")).otherwise(further).alias("template"),
                F.when(F.col("crowded").isNotNull(), left).alias("rest"),
                "requests",
            ),
            "path-walk",
        )
        done.append(moved.where("rest is null").select("template", "requests"))
        walking = moved.where("rest is not null")
    none = paths.select(F.col("path").alias("template"), "requests").limit(0)
    return reduce(DataFrame.union, done, none).groupBy("template").agg(
        F.count("*").alias("paths"), F.sum("requests").alias("requests")
    )
