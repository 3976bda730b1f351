"""Address ranges that send much of the traffic by themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.sources.storage import stored

#: Prefix lengths from the longest to the shortest, by number of address parts:
#: IPv4 addresses have four parts of 8 bits, IPv6 addresses eight of 16.
PREFIXES = {4: (32, 24, 16, 8), 8: (128, 64, 48, 32)}

_BYTE = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}"


def _hex(high: Column, low: Column) -> Column:
    return F.hex(high.cast("int") * 256 + low.cast("int"))


def address_parts(host: Column) -> Column:
    """The parts of an address as an array of text; NULL for other hosts.

    IPv4: four decimal numbers without leading zeros. IPv6: eight groups of four
    lower-case hexadecimal digits, from any standard form.
    """
    quad = [F.regexp_extract(host, rf"^(?:.*:)?{_IPV4}\z", i) for i in range(1, 5)]
    # An IPv6 address may end like an IPv4 one.
    mixed = F.concat(F.regexp_extract(host, r"^(.*:)[^:]*\z", 1), _hex(quad[0], quad[1]), F.lit(":"), _hex(quad[2], quad[3]))
    text = F.when((F.instr(host, ":") > 0) & (F.instr(host, ".") > 0), F.when(quad[0] != "", mixed)).otherwise(host)
    none = F.expr("cast(array() AS array<string>)")

    def groups(side: Column) -> Column:
        return F.when(side == "", none).otherwise(F.split(side, ":"))

    halves = F.split(text, "::")
    left, right = groups(halves[0]), groups(F.get(halves, F.lit(1)))
    gap = 8 - F.size(left) - F.size(right)
    full = (
        F.when(F.size(halves) == 1, F.when(F.size(left) == 8, left))
        .when((F.size(halves) == 2) & (gap >= 1), F.concat(left, F.array_repeat(F.lit("0"), gap), right))
    )
    valid = F.forall(full, lambda group: group.rlike(r"^[0-9A-Fa-f]{1,4}\z"))
    ipv6 = F.when(valid, F.transform(full, lambda group: F.lower(F.lpad(group, 4, "0"))))
    return F.when(host.rlike(rf"^{_IPV4}\z"), F.split(host, r"\.")).when(F.instr(host, ":") > 0, ipv6)


def address_requests(log: DataFrame) -> DataFrame:
    """``parts, requests``: the log rows of each address, however it is spelled."""
    hosts = log.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    addresses = hosts.select(address_parts(F.col("host")).alias("parts"), "requests").where("parts is not null")
    return addresses.groupBy("parts").agg(F.sum("requests").alias("requests"))


def _network(parts: Column, kept: Column, size: int, length: int) -> Column:
    zero, sign = ("0", ".") if size == 4 else ("0000", ":")
    whole = F.concat(kept, F.array_repeat(F.lit(zero), size - length * size // PREFIXES[size][0]))
    return F.concat(F.array_join(whole, sign), F.lit(f"/{length}"))


def heavy_networks(addresses: DataFrame, percent: float = 1) -> DataFrame:
    """Networks with at least ``percent`` of all requests of their own.

    ``addresses`` comes from :func:`address_requests`; store it first, as it is
    read twice. From the longest prefixes to the shortest, a network's own
    requests are those outside all heavy networks within it. Columns: ``network,
    own_requests, all_requests``.

    Each level adds up the one before, so only the first reads all addresses.
    """
    total = addresses.agg(F.sum("requests")).first()[0] or 0
    found, level = [], addresses.select("parts", F.col("requests").alias("own"), F.col("requests").alias("all"))
    for step in range(4):
        size = F.size("parts") if step == 0 else F.col("size")
        kept = F.when(size == 4, F.slice("parts", 1, PREFIXES[4][step] // 8)).otherwise(
            F.slice("parts", 1, PREFIXES[8][step] // 16)
        )
        level = level.groupBy(size.alias("size"), kept.alias("parts")).agg(F.sum("own").alias("own"), F.sum("all").alias("all"))
        level = stored(level, "networks")
        heavy = F.col("own") * 100 >= percent * total
        name = F.when(F.col("size") == 4, _network(F.col("parts"), F.col("parts"), 4, PREFIXES[4][step])).otherwise(
            _network(F.col("parts"), F.col("parts"), 8, PREFIXES[8][step])
        )
        found.append(
            level.where(heavy).select(name.alias("network"), F.col("own").alias("own_requests"), F.col("all").alias("all_requests"))
        )
        level = level.withColumn("own", F.when(heavy, 0).otherwise(F.col("own")))
    return reduce(DataFrame.union, found)
