"""Account rings and churn, on accounts made up for the tests."""

import datetime
import os
import random

from pyspark.sql import functions as F

from logloom.operators import churn
from logloom.operators.rings import account_rings


def test_rings_equal_merging_all_accounts_of_an_address(spark):
    pick = random.Random(6)
    uses = [(f"u{pick.randint(0, 150)}", f"a{pick.randint(0, 120)}") for _ in range(200)]
    uses += [(f"u{i}", f"a{i - 500}") for i in range(500, 520)]  # accounts and addresses of their own
    uses += [(f"c{i + k}", f"chain{i}") for i in range(30) for k in (0, 1)] + [(f"h{i}", "hot") for i in range(300)]
    uses += uses[:50] + [(None, "hot"), ("h1", None), ("hot", "u1")]
    known = {u for u in uses if None not in u}
    ring = {u: u for u, _ in known}
    changed = True
    while changed:
        changed = False
        for address in {a for _, a in known}:
            group = [u for u, a in known if a == address]
            least = min(ring[u] for u in group)
            changed |= any(ring[u] != least for u in group)
            ring.update(dict.fromkeys(group, least))
    common = {a for _, a in known if len([1 for _, b in known if a == b]) > 1}
    expected = {(u, r, len([1 for x in ring.values() if x == r]), len([1 for x, a in known if x == u and a in common]))
                for u, r in ring.items() if any(x == u and a in common for x, a in known)}
    assert {tuple(r) for r in account_rings(spark.createDataFrame(uses, "user string, address string")).collect()} \
        == expected


def test_players_who_fade_are_told_from_regular_ones(spark):
    first, rows = datetime.date(2026, 3, 1), []
    for i in range(600):
        leaves = 5 + i % 30  # regular players come daily, fading ones until some day
        for d in range(28):
            if i % 2 or (d < leaves and (d % 3 == 0 or d < leaves - 6)):
                rows.append((f"p{i}", first + datetime.timedelta(days=d), 3, d == 0))
    activity = spark.createDataFrame(rows, "user string, day date, events long, registered boolean")
    day = first + datetime.timedelta(days=20)
    model = churn.fit_churn(activity, ["user"], day)
    assert model.error < 0.9 * model.share_error
    rated = model.predict(churn.histories(activity, ["user"], day))
    error, share = rated.agg(F.avg((F.col("p_away") - F.col("away")) ** 2), F.avg("away")).first()
    assert error < 0.9 * share * (1 - share)
    assert churn.fit_churn(activity.limit(0), ["user"], day) is None
