"""Accounts and catalogue jobs against plain loops over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from helpers import ts
from strata.operators import accounts, catalogue
from strata.plans.views import FullLoad
from strata.sources.files import Extracts
from strata.tables import GAMES, PURCHASES, USERS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_linked_accounts_chain_through_emails_and_usernames(spark):
    """Accounts made up for the test: a chain of forty, one email that many share, and values that link nobody."""
    made = lambda i, name, mail: (i, name, mail, None, Decimal(0), ts("2024-01-01 00:00:00"))
    users = [made(f"{'C' if i % 2 else 'c'}{i:02d}", f"link{i // 2}", f" LINK{(i + 1) // 2}@x.org ") for i in range(40)]
    users += [made(f"m{i:02d}", f"many{i}", "same@x.org") for i in range(30)]
    users += [made("e1", "", " "), made("e2", " ", ""), made("n1", "same@x.org", "é@x.org"), made("n2", "other", "e@x.org"), made("n2", "other", "e@x.org")]
    want = [(f"c{i:02d}", "c00", 40) for i in range(40)] + [(f"m{i:02d}", "m00", 30) for i in range(30)] + [(x, x, 1) for x in ("e1", "e2", "n1", "n2")]
    assert rows(accounts.link_accounts(spark.createDataFrame(users, USERS.source))) == sorted(want, key=repr)


def test_games_bought_together_equal_all_pairs(spark, sf01, monkeypatch):
    monkeypatch.setattr(accounts, "PIECE", 3)
    buyers = defaultdict(set)
    for r in Extracts(spark, sf01)["purchases"].collect():
        if r.user_id is not None and r.game_id is not None:
            buyers[r.game_id.lower()].add(r.user_id.lower())
    want = []
    for game, own in buyers.items():
        others = [(-len(own & b) / len(own | b), other, len(own & b)) for other, b in buyers.items() if other != game and own & b]
        want += [(game, rank, other, shared, -s) for rank, (s, other, shared) in enumerate(sorted(others)[:10], 1)]
    assert rows(accounts.games_bought_together(spark, sf01)) == sorted(want, key=repr)


def test_profiles_equal_plain_sums(spark, sf01):
    current = {name: FullLoad(spark, sf01).current[name].collect() for name in ("users", "purchases", "reviews", "game_sessions")}
    seen, counts, minutes, games, spend = defaultdict(list), defaultdict(Counter), defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for table, at in (("purchases", "purchased_at"), ("reviews", "created_at"), ("game_sessions", "started_at")):
        for r in current[table]:
            seen[r.user_id].append(r[at])
            counts[r.user_id][table] += 1
            if table != "reviews" and r.game_id is not None:
                games[r.user_id].add(r.game_id)
            if table == "game_sessions":
                minutes[r.user_id][r.game_id] += r.duration_min
            if table == "purchases":
                spend[r.user_id]["?" if r.currency is None else r.currency] += r.price_paid or Decimal("0.00")
    known = {r.id: r for r in current["users"]}
    want = []
    for user in (known.keys() | seen.keys()) - {None}:
        top = min(((-m, g) for g, m in minutes[user].items() if g is not None), default=(0, None))[1]
        account = known.get(user)
        want.append((user, account.country if account else "", account and account.registered_at, min(seen[user], default=None), max(seen[user], default=None),
                     counts[user]["game_sessions"], sum(minutes[user].values()), counts[user]["purchases"], counts[user]["reviews"], len(games[user]), top,
                     sorted(f"{c} {m:.2f}" for c, m in spend[user].items())))
    assert rows(accounts.player_profile(spark, sf01)) == sorted(want, key=repr)


def test_sales_around_changes_count_to_the_microsecond(spark):
    """A game made up for the test, with three versions and purchases at the edges of their windows."""
    at, day, tick = ts("2024-03-10 12:00:00"), dt.timedelta(days=1), dt.timedelta(microseconds=1)
    game = lambda **new: tuple(({"id": "G1", "title": "A", "developer_id": "D", "genre_id": 1, "price": Decimal("5.00"), "release_date": None, "platform": None,
                                 "is_active": None, "created_at": at, "updated_at": at - 90 * day} | new).values())
    games = [game(), game(), game(id="g1", updated_at=at, price=None, developer_id="d", platform=[]), game(updated_at=at + 10 * day, price=None, title="B", platform=[]), game(id="g2")]
    times = [at - 30 * day - tick, at - 30 * day, at - tick, at, at + 10 * day, at + 30 * day - tick, at + 30 * day, at + 40 * day]
    sales = [(f"p{i}", "u", "G1" if i % 2 else "g1", None, None, None, t) for i, t in enumerate(times)]
    found = catalogue.change_effects(spark.createDataFrame(games, GAMES.source), spark.createDataFrame(sales + sales[:3], PURCHASES.source))
    found = [(r.game_id, r.changed, r.old_price, r.new_price, r.purchases_before, r.purchases_after) for r in found.orderBy("changed_at").collect()]
    assert found == [("g1", ["platform", "price"], Decimal("5.00"), None, 2, 3), ("g1", ["title"], None, None, 2, 3)]


def test_changed_rows_of_two_exports(spark):
    """Two exports made up for the test."""
    game = lambda i, title, developer, platform, active=None, price=None: (i, title, developer, 1, price, None, platform, active, None, None)
    before = [game("A", "x", "D1", None), game("A", "x", "D1", None), game("b", "y", "D", ["mac", "linux"], True), game("c", "z", "D", [])]
    after = [game("a", "X", "d1", []), game("B", "y", "d", ["mac"], False, Decimal("7.5")), game("e", "n", "D", None)]
    found = catalogue.changes("games", *(spark.createDataFrame(x, GAMES.source) for x in (before, after)), catalogue.COMPARED["games"])
    edited = lambda i, column, old, new: ("games", i, "edited", column, old, new)
    assert rows(found) == sorted([edited("a", "title", "x", "X"), edited("a", "platform", None, ""), edited("b", "platform", "mac,linux", "mac"), edited("b", "is_active", "true", "false"),
                                  edited("b", "price", None, "7.50"), ("games", "c", "removed", "", None, None), ("games", "e", "added", "", None, None)], key=repr)
