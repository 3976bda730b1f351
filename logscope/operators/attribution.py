"""What each referring site is worth, by the cart visits that would be lost without it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import clf
from logscope.operators import ingest, requests
from logscope.operators.ingest import ALL_PARSED_LINES_SQL, each_line_once_sql
from logscope.operators.referrals import CART_PATH, OWN_DOMAIN
from logscope.sources.storage import stored

#: Length of the slices of time in which a host's requests are put in order.
SLICE_SECONDS = 60
#: Chances below this are taken as 0.
LEAST_CHANCE = 1e-15


def referred_steps(lines: DataFrame, own_domain: str = OWN_DOMAIN, cart_path: str = CART_PATH) -> DataFrame:
    """Requests that another site referred or that reach the cart, with what follows them.

    ``lines`` holds each line once. ``domain`` is the external site, NULL for a
    cart request without one. ``next`` holds the domain of the host's next such
    request in the same slice of time; the struct is NULL if there is none.
    ``carts`` counts the cart requests before this one in the slice.
    """
    rows = ingest.log_rows(lines).select(
        "log_file", "line_no", "host", "path", "value",
        clf.instant_epoch_seconds("time", "offset_seconds").alias("instant"),
    )
    domain = clf.referer_domain(F.col("referer"))
    external = (domain != "") & (domain != own_domain) & ~domain.endswith("." + own_domain)
    steps = requests.with_referer_and_agent(rows).select(
        "host",
        F.floor(F.col("instant") / SLICE_SECONDS).alias("slice"),
        F.struct("instant", "log_file", "line_no").alias("place"),
        F.when(external, domain).alias("domain"),
        F.coalesce(F.substring_index("path", "?", 1) == cart_path, F.lit(False)).alias("cart"),
    ).where("cart or domain is not null")
    in_order = Window.partitionBy("host", "slice").orderBy("place")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return steps.select(
        "*",
        F.lead(F.struct("domain")).over(in_order).alias("next"),
        F.coalesce(F.count_if("cart").over(before), F.lit(0)).alias("carts"),
    )


def _slices(steps: DataFrame) -> DataFrame:
    """Per host and slice: its last step, the step after it, and the last cart request before the slice."""
    by_slice = Window.partitionBy("host").orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    ends = steps.groupBy("host", "slice").agg(
        F.min_by(F.struct("domain"), "place").alias("first"),
        F.max_by(F.struct("domain", "cart"), "place").alias("last"),
        F.count_if("cart").alias("slice_carts"),
    )
    cart = F.when(F.col("slice_carts") > 0, F.struct("slice", F.col("slice_carts").alias("carts")))
    return ends.select(
        "host", "slice", "last",
        F.lead("first").over(by_slice).alias("next"),
        F.last(cart, ignorenulls=True).over(earlier).alias("since"),
    )


def _moves(steps: DataFrame, slices: DataFrame) -> DataFrame:
    """``domain, next_domain, to_cart, moves``: what follows the visits from each site.

    ``next_domain`` is NULL where a journey ends, in the cart or without it.
    """
    inside = steps.where("cart or next is not null").select("domain", "cart", "next")
    across = slices.where("not last.cart").select("last.*", "next")
    goes_on = ~F.col("cart")
    return (
        inside.unionByName(across)
        .where("domain is not null")
        .select(
            "domain",
            F.when(goes_on, F.col("next.domain")).alias("next_domain"),
            # A next step without a domain is a cart request.
            (F.col("cart") | (F.col("next").isNotNull() & F.col("next.domain").isNull())).alias("to_cart"),
        )
        .groupBy("domain", "next_domain", "to_cart")
        .agg(F.count("*").alias("moves"))
    )


def _journeys(steps: DataFrame, slices: DataFrame) -> DataFrame:
    """``domain, journeys``: a journey is named after the cart request before it."""
    since = F.when(F.col("carts") > 0, F.struct("slice", "carts")).otherwise(F.col("since"))
    seen = steps.where("domain is not null").select("host", "slice", "carts", "domain").distinct()
    return (
        seen.join(slices.select("host", "slice", "since"), ["host", "slice"])
        .select("host", since.alias("since"), "domain")
        .distinct()
        .groupBy("domain")
        .agg(F.count("*").alias("journeys"))
    )


def expected_visits(chances: DataFrame) -> DataFrame:
    """How often a walk from each site is expected to visit each other one.

    ``chances`` has ``domain, next_domain, chance``. The result has the same
    columns, with the expected visits as ``chance``, the start included. Each
    round doubles the length of the walks counted, so few rounds are needed.
    """
    start = chances.select("domain").distinct().select(
        F.lit(True).alias("total"), "domain", F.col("domain").alias("next_domain"), F.lit(1.0).alias("chance")
    )
    walks = stored(start.union(chances.select(F.lit(False), "domain", "next_domain", "chance")), "walks")
    while not walks.where("not total").isEmpty():
        further = walks.where("not total").select(
            F.col("domain").alias("next_domain"), F.col("next_domain").alias("further"), F.col("chance").alias("more")
        )
        longer = walks.join(further, "next_domain").select(
            "total", "domain", F.col("further").alias("next_domain"), (F.col("chance") * F.col("more")).alias("chance")
        )
        sums = longer.union(walks.where("total")).groupBy("total", "domain", "next_domain")
        walks = stored(sums.agg(F.sum("chance").alias("chance")).where(F.col("chance") > LEAST_CHANCE), "walks")
    return walks.drop("total")


def referer_removal_effect(steps: DataFrame) -> DataFrame:
    """Per external site, the share and number of cart visits that would be lost without it.

    ``steps`` comes from :func:`referred_steps`; store it first, as it is read
    several times. A host's requests split into journeys, each up to a cart
    request or the host's last one. The sites along the journeys form a Markov
    chain that ends in the cart or outside. ``removal_effect`` is the share of
    its walks into the cart that pass the site.

    Walks reach a site for the first time as often as they visit it, divided by
    the visits expected once there. So one table of expected visits answers for
    all sites, and the chain isn't solved again for each. That table can hold
    every pair of referring sites.
    """
    slices = stored(_slices(steps), "slices")
    moves = stored(_moves(steps, slices), "moves")
    sites = moves.groupBy("domain").agg(
        F.sum("moves").alias("visits"), (F.sum(F.when(F.col("to_cart"), F.col("moves")).otherwise(0))).alias("to_cart")
    )
    chances = moves.where("next_domain is not null").join(sites.select("domain", "visits"), "domain").select(
        "domain", "next_domain", (F.col("moves") / F.col("visits")).alias("chance")
    )
    ends = sites.select(F.col("domain").alias("next_domain"), (F.col("to_cart") / F.col("visits")).alias("cart"))
    # Sites that nothing follows have no chances of their own, but are visited once.
    only = sites.join(chances, "domain", "left_anti").select("domain", F.col("domain").alias("next_domain"), F.lit(1.0))
    reached = expected_visits(chances).union(only).join(ends, "next_domain").groupBy("domain").agg(
        F.sum(F.col("chance") * F.col("cart")).alias("cart"),
        F.sum(F.when(F.col("domain") == F.col("next_domain"), F.col("chance"))).alias("returns"),
    )
    carts = steps.agg(F.count_if("cart").alias("carts"))
    lost = F.col("visits") / F.col("returns") * F.col("cart")
    return (
        sites.select("domain", "visits")
        .join(reached, "domain")
        .join(_journeys(steps, slices), "domain")
        .join(F.broadcast(carts))  # one row
        .select(
            "domain", "journeys",
            F.when(F.col("carts") > 0, lost / F.col("carts")).otherwise(0.0).alias("removal_effect"),
            lost.alias("lost_carts"),
        )
    )


# Reference SQL (DuckDB) over ``access_lines`` and ``edge_lines``. It walks the
# chain step by step, once for each site with all moves into that site lost.
REFERER_REMOVAL_EFFECT_SQL = each_line_once_sql(ALL_PARSED_LINES_SQL).replace("WITH matched", "WITH RECURSIVE matched") + f"""
, referred AS (
  SELECT host, epoch(time) - offset_seconds AS instant, log_file, line_no,
         split_part(path, '?', 1) = '{CART_PATH}' AS cart,
         lower(regexp_replace(regexp_replace(regexp_extract(
           regexp_extract(value, '{requests.COMBINED_TAIL_PATTERN_SQL}', 1),
           '(?i)^https?://([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]+$', '')) AS domain
  FROM parsed WHERE time IS NOT NULL
), numbered AS (
  SELECT host, cart, row_number() OVER w AS n,
         coalesce(count(*) FILTER (WHERE cart) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey,
         CASE WHEN domain != '' AND domain != '{OWN_DOMAIN}' AND NOT ends_with(domain, '.{OWN_DOMAIN}') THEN domain END AS domain
  FROM referred WINDOW w AS (PARTITION BY host ORDER BY instant, log_file, line_no)
), journeys AS (
  SELECT host, journey, bool_or(cart) AS cart,
         ['>start'] || coalesce(list('=' || domain ORDER BY n) FILTER (WHERE domain IS NOT NULL), [])
           || [CASE WHEN bool_or(cart) THEN '>cart' ELSE '>lost' END] AS states
  FROM numbered GROUP BY host, journey
), moves AS (
  SELECT states[i] AS a, states[i + 1] AS b, count(*) AS moves
  FROM (SELECT states, unnest(range(1, len(states))) AS i FROM journeys) GROUP BY 1, 2
), chances AS MATERIALIZED (SELECT a, b, moves / sum(moves) OVER (PARTITION BY a) AS chance FROM moves),
sites AS (SELECT b AS site FROM moves WHERE b LIKE '=%' GROUP BY b UNION ALL SELECT ''),
walks AS (
  SELECT 0 AS step, site, '>start' AS state, 1.0::DOUBLE AS chance FROM sites
  UNION ALL
  SELECT step + 1, site, b, sum(w.chance * c.chance)
  FROM walks w JOIN chances c ON w.state = c.a AND c.b != w.site WHERE step < 1000 AND w.chance > 1e-18 GROUP BY 1, 2, 3
), carts AS (SELECT site, coalesce(sum(chance) FILTER (WHERE state = '>cart'), 0) AS p FROM walks GROUP BY site),
effects AS (
  SELECT site, CASE WHEN t.p = 0 THEN 0 ELSE 1 - c.p / t.p END AS effect
  FROM carts c CROSS JOIN (SELECT p FROM carts WHERE site = '') t WHERE site != ''
)
SELECT substr(site, 2) AS domain, (SELECT count(*) FROM journeys WHERE list_contains(states, site)) AS journeys,
       effect AS removal_effect, effect * (SELECT count(*) FROM journeys WHERE cart) AS lost_carts
FROM effects
"""
