"""Greedy site choice and topics with gapless offsets, compared with plain versions on made-up rows."""

import datetime as dt
import random

import pytest

from geopush.plans import jobs, pings, sites


def plain_greedy(reach, most):
    clients, done, out = {}, set(), []
    for site, client in reach:
        clients.setdefault(site, set()).add(client)
    while len(out) < most and clients:
        n, site = min((-len(c - done), s) for s, c in clients.items())
        if n == 0:
            break
        done |= clients[site]
        out.append((site, -n))
    return out


@pytest.mark.parametrize("seed, counted, page", [(1, 16, 10_000), (2, 1, 3), (3, 4, 5)])
def test_greedy_sites_equal_plain_greedy(spark, monkeypatch, seed, counted, page):
    monkeypatch.setattr(sites, "FIRST_COUNTED", counted)
    monkeypatch.setattr(sites, "BOUNDS_PAGE", page)
    rng = random.Random(seed)
    reach = {(rng.randint(1, 40), f"c{int(rng.paretovariate(0.7)) % 60}") for _ in range(250)}
    found = sites.greedy_sites(spark.createDataFrame(sorted(reach), "site bigint, client_id string"), 8)
    assert found == plain_greedy(reach, 8)


def test_no_clients_no_sites(spark):
    assert sites.greedy_sites(spark.createDataFrame([], "site bigint, client_id string"), 5) == []


def test_chosen_sites_never_add_more_than_the_one_before(spark, sf001):
    rows = sites.new_campaign_sites(spark, sf001).orderBy("site_rank").collect()
    new = [r["new_clients"] for r in rows]
    assert rows and new == sorted(new, reverse=True)
    assert [r["clients_so_far"] for r in rows] == [sum(new[: i + 1]) for i in range(len(new))]


def test_replayed_history_equals_the_unique_pings(spark, sf001):
    replayed = jobs.replay_ping_history(spark, sf001).cache()
    unique = pings.dedup_pings(spark, sf001)
    assert replayed.select(*unique.columns).exceptAll(unique).isEmpty() and unique.exceptAll(replayed.select(*unique.columns)).isEmpty()
    by_partition = replayed.groupBy("partition").agg({"offset": "max", "client_id": "count"}).collect()
    assert len(by_partition) == 5 and all(r["max(offset)"] + 1 == r["count(client_id)"] for r in by_partition)
    replayed.unpersist()
