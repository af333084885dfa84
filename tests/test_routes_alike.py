"""Routes that follow the same way, against a plain walk over all pairs."""

import json
import math

import pytest

from geopush.plans import alike, routes


def metres(p, q):
    (a, b), (c, d) = ([math.radians(v) for v in x] for x in (p, q))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 12_742_000 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def plain_gap(one, other):
    """The textbook table of least gaps, row by row."""
    row = []
    for i, p in enumerate(one):
        new = []
        for j, q in enumerate(other):
            ways = ([row[j]] if i else []) + ([new[j - 1]] if j else []) + ([row[j - 1]] if i and j else [])
            new.append(max(metres(p, q), min(ways)) if ways else metres(p, q))
        row = new
    return row[-1]


def plain_pairs(ways):
    """Every pair at most 500 m apart; pairs whose ends are further apart than that cannot be."""
    found, ids = {}, sorted(ways)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if max(metres(ways[a][0], ways[b][0]), metres(ways[a][-1], ways[b][-1])) < 501:
                gap = int(plain_gap(ways[a], ways[b]))
                if gap <= 500:
                    found[a, b] = gap
    return found


def as_dict(pairs):
    rows = [tuple(r) for r in pairs.select("route_id", "other_route_id", "gap_m").collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2] for r in rows}


def test_made_up_routes(spark, tmp_path):
    way = [[50 + i / 200, 10 + math.sin(i / 5) / 50] for i in range(60)]
    ways = {
        1: way, 2: way, 3: way[::-1],
        4: [[a + 0.002, b] for a, b in way],  # 222 m north
        5: [[a + 0.0046, b] for a, b in way],  # 511 m north of the first, 289 m of the fourth
        6: [p for p in way for _ in range(3)],
        7: way[:30] + [[51.0, 11.0]] + way[30:],
        8: [[10.0, 179.999], [10.1, 179.999]], 9: [[10.0, -179.999], [10.1, -179.999]],  # across the date line
        10: [[89.9999, 0.0]], 11: [[89.9999, 180.0], [89.9999, 90.0]],  # around the pole
        12: way[:20] + way[10:20][::-1] + way[10:],  # goes back for a while
    }
    rows = [(i, json.dumps(w)) for i, w in ways.items()]
    rows += [(20, None), (21, "[]"), (22, "[[1,"), (23, "[[95.0, 1.0], [1.0]]"), (24, json.dumps([[95.0, 1.0], [1.0], *way]))]
    found = as_dict(alike.alike_pairs(spark.createDataFrame(rows, "route_id bigint, polyline string"), str(tmp_path / "ways")))
    assert found == plain_pairs(ways | {24: way})
    assert found[1, 2] == found[1, 6] == found[1, 24] == 0 and (1, 3) not in found and (1, 5) not in found and (8, 9) in found


def test_no_routes_have_no_pairs(spark, tmp_path):
    none = spark.createDataFrame([], "route_id bigint, polyline string")
    assert alike.alike_pairs(none, str(tmp_path / "ways")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_stored_routes_equal_all_pairs(spark, data_root, scale):
    root, ways = f"{data_root}/{scale}", {}
    for r in routes.route_points(spark, root).orderBy("route_id", "pos").collect():
        if r["lat"] is not None and r["lon"] is not None and abs(r["lat"]) <= 90 and abs(r["lon"]) <= 180:
            ways.setdefault(r["route_id"], []).append((r["lat"], r["lon"]))
    assert as_dict(alike.routes_alike(spark, root)) == plain_pairs(ways)
