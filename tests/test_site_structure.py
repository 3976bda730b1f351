"""Path templates, heavy networks, weekly overlaps and trails against plain versions."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_dir, duck_connection, duck_rows, rows_of
from logscope.operators import intervals, networks, overlap, pages, templates
from logscope.operators.ingest import ALL_PARSED_LINES_SQL
from logscope.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


def plain_templates(paths: dict[str, int], most: int, percent: int) -> dict[str, tuple[int, int]]:
    built = {path: [] for path in paths}
    depth = 0
    while any(len(built[path]) <= path.count("/") for path in paths):
        met = defaultdict(Counter)
        for path, done in built.items():
            if depth <= path.count("/"):
                met[tuple(done)][path.split("/")[depth]] += 1
        for path, done in built.items():
            if depth <= path.count("/"):
                segment, own = path.split("/")[depth], met[tuple(done)]
                if len(own) > most and own[segment] * 100 < percent * sum(own.values()):
                    segment = "{name}" + (segment[segment.rindex(".") :] if "." in segment else "")
                built[path] = [*done, segment]
        depth += 1
    found = defaultdict(lambda: (0, 0))
    for path, done in built.items():
        count, requests = found["/".join(done)]
        found["/".join(done)] = count + 1, requests + paths[path]
    return dict(found)


def test_path_templates_equal_a_plain_version(spark, folder, duck):
    sql = ALL_PARSED_LINES_SQL + "SELECT split_part(path, '?', 1), count(*) FROM log GROUP BY 1"
    expected = plain_templates(dict(duck_rows(duck, sql)), 30, 3)
    assert {r[0]: r[1:] for r in rows_of(jobs.path_templates(spark, folder))} == expected
    assert any("{name}" in template for template in expected)


def test_templates_of_names_inside_names(spark):
    # Made-up paths: years hold many pages, and rare segments stand beside a common one.
    paths = {f"/{year}/{page}.html": 1 for year in range(40) for page in range(5)}
    paths |= {f"/docs/{i}/index": 2 for i in range(60)} | {"": 3, "/": 4, "//": 1, "/docs": 1, "/a.b.c": 1, "/docs/x/": 1}
    table = spark.createDataFrame(list(paths.items()), "path string, requests long")
    for most, percent in ((30, 3), (3, 10), (2, 50)):
        found = {r[0]: r[1:] for r in rows_of(templates.path_templates(table, most, percent))}
        assert found == plain_templates(paths, most, percent)
    assert templates.path_templates(table.limit(0)).count() == 0


def plain_networks(hosts: dict[str, int]) -> set[tuple]:
    rows = defaultdict(int)
    for host, requests in hosts.items():
        try:
            rows[ipaddress.ip_address(host)] += requests
        except ValueError:
            continue
    total, own, found = sum(rows.values()), dict(rows), set()
    for v4, v6 in ((32, 128), (24, 64), (16, 48), (8, 32)):
        sums = Counter()
        for address, requests in own.items():
            sums[ipaddress.ip_network((address, v4 if address.version == 4 else v6), strict=False)] += requests
        for network, requests in sums.items():
            if requests * 100 >= total:
                everything = sum(n for address, n in rows.items() if address in network)
                text = str(network) if network.version == 4 else f"{network.network_address.exploded}/{network.prefixlen}"
                found.add((text, requests, everything))
                own = {address: n for address, n in own.items() if address not in network}
    return found


def test_heavy_networks_equal_a_plain_version(spark, folder, duck):
    hosts = dict(duck_rows(duck, ALL_PARSED_LINES_SQL + "SELECT host, count(*) FROM log GROUP BY 1"))
    expected = plain_networks(hosts)
    assert expected and set(rows_of(jobs.heavy_networks(spark, folder))) == expected


def test_addresses_are_read_in_every_spelling(spark):
    # Made-up hosts: one address in several forms, and texts that are no address.
    hosts = [
        "1.2.3.4", "01.2.3.4", "256.1.1.1", "1.2.3", "1.2.3.4.5", "1.2.3.4\n", "a.b", "", "2001:DB8::1", "2001:db8:0:0:0:0:0:1",
        "2001:0db8::0:1", "::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", "::1::", "1:2:3",
        "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.400", "12345::", ":1:2:3:4:5:6:7", "g::1", ":::", "1:2:3:4:5:6:7:",
    ]
    table = spark.createDataFrame([(host,) for host in hosts], "host string")
    found = {r.host: r.parts for r in table.select("host", networks.address_parts(table["host"]).alias("parts")).collect()}
    for host in hosts:
        try:
            address = ipaddress.ip_address(host)
            parts = host.split(".") if address.version == 4 else re.findall("....", f"{int(address):032x}")
            assert found[host] == parts, host
        except ValueError:
            assert found[host] is None, host


def test_visitor_overlap_is_near_the_exact_counts(spark, folder, duck):
    exact = {r[:2]: r[2:] for r in duck_rows(duck, overlap.WEEKLY_VISITOR_OVERLAP_SQL)}
    found = {r[:2]: r[2:] for r in rows_of(jobs.visitor_overlap(spark, folder))}
    assert found.keys() == exact.keys()
    for pair, (a, b, shared) in exact.items():
        assert found[pair][0] == pytest.approx(a, rel=0.05) and found[pair][1] == pytest.approx(b, rel=0.05)
        assert abs(found[pair][2] - shared) <= 0.05 * (a + b - shared)


def test_summaries_grow_by_batches_and_answer_any_ranges(spark, tmp_path):
    def log(hosts: range, day: int):
        return spark.createDataFrame([(f"h{i}", dt.datetime(2024, 6, day)) for i in hosts], "host string, time timestamp_ntz")

    path = str(tmp_path / "hosts")
    overlap.add_daily_hosts(log(range(0, 40_000), 1), path, "one")
    overlap.add_daily_hosts(log(range(20_000, 60_000), 2), path, "two")
    overlap.add_daily_hosts(log(range(20_000, 60_000), 2), path, "two")  # again
    overlap.add_daily_hosts(log(range(60_000, 61_000), 1), path, "three")
    day = lambda n: dt.date(2024, 6, n)
    ranges = spark.createDataFrame([(day(1), day(1)), (day(2), day(3)), (day(5), day(6))], "start date, end date")
    found = rows_of(overlap.visitor_overlap(overlap.read_daily_hosts(spark, path), ranges))
    exact = {(1, 2): (41_000, 40_000, 20_000), (1, 5): (41_000, 0, 0), (2, 5): (40_000, 0, 0)}
    assert {(a.day, b.day) for a, b, *_ in found} == exact.keys()
    for a, b, *counts in found:
        assert counts == pytest.approx(exact[a.day, b.day], rel=0.1, abs=1)


def plain_period(minutes: set[int]) -> tuple[int, int, float]:
    pairs = [sum(minute + gap in minutes for minute in minutes) for gap in range(1441)]
    excess, gap = max((pairs[gap] - pairs[gap // 2], -gap) for gap in range(2, 1441))
    return len(minutes), -gap, excess / len(minutes)


def test_periods_of_made_up_hosts(spark):
    hosts = {
        "every five minutes": set(range(-3000, 6000, 5)),
        "once a day": set(range(7, 40 * 1440, 1440)),
        "always": set(range(1000, 7000)),
        "burst over midnight": set(range(1430, 1455)),
        "growing gaps": {n * n * 37 for n in range(25)},
        "twice an hour, late at times": {30 * n + (n % 7 == 0) for n in range(300)},
        "rare": set(range(0, 190, 10)),
    }
    table = spark.createDataFrame([(h, m) for h, own in hosts.items() for m in own], "host string, minute long")
    found = {r.host: (r.active_minutes, r.period_minutes, r.score) for r in intervals.periodic_clients(table).collect()}
    assert found == {host: plain_period(own) for host, own in hosts.items() if host != "rare"}
    assert found["every five minutes"][1] == 5 and found["once a day"][1] == 1440
    assert intervals.periodic_clients(table.limit(0)).count() == 0


@pytest.mark.parametrize("min_common", [1, 3, 5])
def test_recommendations_beside_crawlers(spark, min_common):
    # Made-up readers: six crawlers read all pages or half of them, visitors a few each.
    draw = random.Random(4)
    reads = {(f"crawler{i}", f"/{page}") for i in range(6) for page in range(0, 40, 1 + i % 2)}
    reads |= {(f"visitor{i}", f"/{int(draw.triangular(0, 40, 0))}") for i in range(60) for _ in range(5)}
    readers = defaultdict(set)
    for host, page in reads:
        readers[page].add(host)
    expected = set()
    for page, own in readers.items():
        scored = [(-len(own & them) / len(own | them), other, len(own & them)) for other, them in readers.items() if other != page]
        best = sorted(pair for pair in scored if pair[2] >= min_common)[:5]
        expected |= {(page, rank, other, common, -score) for rank, (score, other, common) in enumerate(best, 1)}
    table = spark.createDataFrame(list(reads), "host string, page string")
    assert set(rows_of(pages.page_recommendations(table, 5, min_common))) == expected
