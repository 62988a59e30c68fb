"""Generate a small random export with a high rate of every kind of data quality issue.

The rows are synthetic, and their text is corrupted on purpose. IDs come from small pools to produce
duplicate keys, orphan rows and timestamp ties. Each pool's first ID gets a third of the samples.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallyhouse.model.forum import REQUIRED_ARGUMENTS
from tests import support

_DAYS = "2024-12-28 2024-12-31 2025-01-01 2025-02-01 2025-09-07 2025-12-01 2025-12-31 2026-01-01"
_TIME_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 30, 60, 91, 700)]
_TIME_OFFSETS += [
    timedelta(minutes=60, microseconds=1),
    timedelta(days=1, microseconds=-1),
]
_CURRENCY_CODES = ["BGN", "EUR", "USD", "XTS", "eur", "EUR "]
_AMOUNTS = ["0", "0.0001", "-0.0005", "1.0050", "100", "-33.3333", "98765432109.8765"]
_VOTE_VALUES = [1, 1, 1, 1, -1, -1, -1, None, 0, 2]


class _RandomDataGenerator(random.Random):
    """Generator of random IDs, timestamps and strings."""

    def ids(self, count: int) -> list[int]:
        return self.sample([*range(-3, 2 * count), 2**31, 2**40, 2**40 + 1], count)

    def pick(self, ids: list[int]) -> int:
        return self.choices([ids[0], self.choice(ids), max(ids) + 1], [33, 62, 5])[0]

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def time(self) -> datetime:
        return datetime.fromisoformat(self.choice(_DAYS.split())) + self.choice(
            _TIME_OFFSETS
        )

    def text(self, word: str, max_length: int) -> str:
        variants = [
            word,
            word.upper(),
            word + " " * max_length,
            f" {word}",
            "🙂" * max_length,
            "я" * (max_length + 1),
        ]
        return self.choices(variants, [70, 12, 8, 4, 3, 3])[0]

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Simulate redelivery: duplicate some rows, repeat the first many times, and shuffle."""
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def generate_edge_case_export(seed: int) -> dict[str, list[dict]]:
    """Return the rows of all thirteen export files, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = _generate_forum_tables(rng) | _generate_bank_tables(rng)
    user_ids = [row["id"] for row in tables["forum_users"]]
    return tables | {"user_changes": _generate_user_changes(rng, user_ids)}


def _generate_user_changes(
    rng: _RandomDataGenerator, user_ids: list[int]
) -> list[dict]:
    def generate_change(change_id: int) -> dict:
        return {
            "change_id": change_id,
            "user_id": rng.maybe(rng.pick(user_ids)),
            "changed_at": rng.time(),
            "username": rng.maybe(rng.text("renamed", 50), 0.9),
            "status": rng.maybe(rng.text(rng.choice(["active", "suspended"]), 20), 0.3),
        }

    return rng.delivered([generate_change(change_id) for change_id in rng.ids(200)])


def _generate_forum_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    pools = {"user_id": 30, "community_id": 7, "flair_id": 9, "post_id": 40}
    pools = {name: rng.ids(count) for name, count in pools.items()}
    users, communities, flairs, posts = pools.values()
    authors = users[:12]
    pick = rng.pick
    maybe = rng.maybe

    def generate_common_fields() -> dict:
        return {"created_at": maybe(rng.time()), "score": maybe(rng.randint(-2, 4))}

    def generate_user(id: int) -> dict:
        name = rng.text(f"zoë{id % 45}", 50)
        email = maybe(rng.text("mail", 100), 0.5)
        return support.user(
            id, username=name, email=email, created_at=maybe(rng.time())
        )

    def generate_community(id: int) -> dict:
        name = rng.text(f"клуб{id % 11}", 50)
        return support.community(
            id, name=name, is_private=rng.choice([False, False, True, None])
        )

    def generate_flair(id: int) -> dict:
        return support.make_flair(
            id, pick(communities), text=maybe(rng.text(f"tag{id % 3}", 50))
        )

    def generate_post(id: int) -> dict:
        return support.post(
            id, pick(authors), pick(communities), **generate_common_fields()
        ) | {
            "flair_id": maybe(pick(flairs), 0.3),
            "title": maybe(rng.text(f"title {id % 5}", 255)),
            "type": maybe(rng.text("link", 20)),
        }

    def generate_vote() -> dict:
        columns = {"seq": maybe(rng.randint(1, 3), 0.6), "voted_at": maybe(rng.time())}
        return support.make_vote(
            pick(users), pick(posts), rng.choice(_VOTE_VALUES), **columns
        )

    def generate_call(event_id: int) -> dict:
        weights = [120, 30, 20, 25, 25, 15, 5, 8, 12, 6, 5, 2]
        (op,) = rng.choices([*REQUIRED_ARGUMENTS, "VOTE"], weights)
        sample_id = rng.choice if op.startswith("delete") else pick
        arg_names = REQUIRED_ARGUMENTS.get(op, ["user_id"])
        arguments = {
            name: maybe(sample_id(pools.get(name, [1, 2, 3])), 0.04)
            for name in arg_names
        }
        if op in ("vote", "unvote"):
            arguments |= {
                "seq": maybe(rng.randint(1, 3), 0.6),
                "value": rng.choice(_VOTE_VALUES),
            }
        if op.startswith("add"):
            arguments |= {
                "title": maybe(rng.text("new", 255)),
                "content": maybe("body\n"),
            }
        return support.make_call(event_id, op, called_at=rng.time(), **arguments)

    comments = (
        support.make_comment(
            pick(posts),
            rng.choice([1, 1, 2, 3, 2**33]),
            pick(authors),
            **generate_common_fields(),
        )
        for _ in range(120)
    )
    subscriptions = (
        support.make_subscription(
            pick(users), pick(communities), since=maybe(rng.time())
        )
        for _ in range(90)
    )
    return {
        "forum_users": [generate_user(id) for id in users],
        "communities": [generate_community(id) for id in communities],
        "flairs": [generate_flair(id) for id in flairs],
        "posts": [generate_post(id) for id in posts],
        "post_comments": _deduplicate_by_key(comments, "post_id", "seq"),
        "subscriptions": _deduplicate_by_key(subscriptions, "user_id", "community_id"),
        "votes": _deduplicate_by_key(
            (generate_vote() for _ in range(600)), "user_id", "post_id", "seq"
        ),
        "forum_calls": rng.delivered(
            [generate_call(event_id) for event_id in rng.ids(400)]
        ),
    }


def _generate_bank_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    cards = rng.ids(25)
    accounts = rng.ids(40)
    pick = rng.pick
    maybe = rng.maybe

    def generate_state() -> int:
        return rng.choice([1, 1, 1, 1, 0, 2])

    def generate_card(card_id: int) -> dict:
        expires = rng.choice([rng.time(), datetime(2022, rng.randint(1, 12), 28)])
        return support.make_card(
            card_id,
            validation_date=expires,
            cvv=rng.text("12", 3),
            state=generate_state(),
        )

    def generate_account(account_id: int) -> dict:
        return support.account(account_id, rng.choice(_AMOUNTS)) | {
            "iban": rng.text(f"xx{account_id % 50}", 34),
            "bank_code": rng.text(f"branch{account_id % 3}", 11),
            "client_id": rng.randint(1, 15),
            "first_name": rng.text(rng.choice(["Velmira", "Vélmira"]), 150),
            "last_name": rng.text("Dostravek", 150),
            "national_id": rng.text(f"id{account_id % 9}", 15),
            "currency_code": rng.choice(_CURRENCY_CODES),
            "card_id": pick(cards),
            "state": generate_state(),
            "opened_at": rng.time(),
        }

    def generate_payment(transaction_id: int) -> dict:
        return support.make_payment(
            transaction_id, maybe(pick(accounts)), maybe(rng.choice(_AMOUNTS))
        ) | {
            "receiver_iban": maybe(rng.text(f"xx{rng.randrange(120)}", 34)),
            "currency_code": maybe(rng.choice(_CURRENCY_CODES[:3] + _CURRENCY_CODES)),
            "created_on": maybe(rng.time()),
            "state": maybe(generate_state()),
        }

    def generate_exchange_rate() -> dict:
        day = rng.time().strftime("%d.%m.%Y")
        day = rng.choice(
            [day] * 12 + [f"{day} ", f"{day}\n", day[1:], "30.02.2025", "2025-01-01"]
        )
        sell, buy = (
            maybe(rng.choice([0.5, 1.95583, 0.123456785, 77.25]), 0.2) for _ in "sb"
        )
        return support.make_exchange_rate(
            maybe(rng.choice(["BGN", "EUR", "USD", "eur"])), maybe(day), sell, buy
        )

    return {
        "bank_cards": [generate_card(card_id) for card_id in cards],
        "bank_accounts": rng.delivered(
            [generate_account(account_id) for account_id in accounts]
        ),
        "bank_transactions": rng.delivered(
            [generate_payment(transaction_id) for transaction_id in rng.ids(300)]
        ),
        "exchange_rates": [generate_exchange_rate() for _ in range(60)],
    }


def _deduplicate_by_key(rows, *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )
