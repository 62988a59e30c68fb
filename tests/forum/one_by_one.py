"""Sequential in-memory reference implementation of the forum rules, used to verify the replay."""

from __future__ import annotations

from collections import Counter

from tallyhouse.model.forum import FORUM, REQUIRED_ARGUMENTS

_TABLE_BY_SUBJECT = {
    "user": "forum_users",
    "community": "communities",
    "flair": "flairs",
    "post": "posts",
    "comment": "post_comments",
}


class InMemoryForum:
    """The eight forum tables, each stored as a dictionary of rows by primary key."""

    def __init__(self, export: dict[str, list[dict]]):
        votes = export["votes"]
        export = export | {
            "post_votes": [vote for vote in votes if vote.get("seq") is None],
            "comment_votes": [vote for vote in votes if vote.get("seq") is not None],
        }
        self.tables = {
            table.name: {
                tuple(map(row.get, table.key)): dict(row) for row in export[table.name]
            }
            for table in FORUM
        }
        self.last_post = max(
            (post_id for (post_id,) in self.tables["posts"]), default=0
        )
        self.last_seq = Counter(dict(sorted(self.tables["post_comments"])))

    def replay(self, calls: list[dict]) -> dict[int, str]:
        """Run each distinct call in time order, and return the outcomes by event id."""
        distinct_calls = {(call["called_at"], call["event_id"]): call for call in calls}
        return {
            call["event_id"]: self._run(call)
            for _, call in sorted(distinct_calls.items())
        }

    def _run(self, call: dict) -> str:
        op = call["op"]
        if op not in REQUIRED_ARGUMENTS:
            return "unknown_op"
        if any(call.get(name) is None for name in REQUIRED_ARGUMENTS[op]):
            return "missing_argument"
        if op == "vote" and call.get("value") not in (-1, 1, None):
            return "bad_value"
        id_fields = [name for name in REQUIRED_ARGUMENTS[op] if name != "seq"]
        referenced_keys = {
            name.removesuffix("_id"): (call[name],) for name in id_fields
        }
        if op in ("vote", "unvote", "delete_comment") and call.get("seq") is not None:
            referenced_keys["comment"] = (*referenced_keys.pop("post"), call["seq"])
        for subject, key in referenced_keys.items():
            if key not in self.tables[_TABLE_BY_SUBJECT[subject]]:
                return f"unknown_{subject}"
        return getattr(self, f"_{op}")(call, *referenced_keys.values()) or "accepted"

    def _vote(self, call, user_key, rated_key):
        votes = self._votes_on(rated_key)
        key = user_key + rated_key
        last_voted_at = votes.get(key, {}).get("voted_at")
        if last_voted_at is None or last_voted_at <= call["called_at"]:
            votes[key] = call | {"voted_at": call["called_at"]}
            if call["op"] == "unvote":
                del votes[key]
        self._rescore(rated_key)

    _unvote = _vote

    def _add_post(self, call, user_key, community_key):
        self.last_post += 1
        title = call.get("title") and call["title"][:255]
        defaults = {"type": "text", "created_at": call["called_at"], "score": 0}
        post = call | defaults | {"id": self.last_post, "title": title}
        self.tables["posts"][(self.last_post,)] = post

    def _add_comment(self, call, user_key, post_key):
        self.last_seq[call["post_id"]] += 1
        seq = self.last_seq[call["post_id"]]
        defaults = {"seq": seq, "created_at": call["called_at"], "score": 0, "depth": 0}
        self.tables["post_comments"][(*post_key, seq)] = call | defaults

    def _subscribe(self, call, user_key, community_key):
        subscription = call | {"since": call["called_at"]}
        self.tables["subscriptions"].setdefault(user_key + community_key, subscription)

    def _unsubscribe(self, call, user_key, community_key):
        self.tables["subscriptions"].pop(user_key + community_key, None)

    def _delete_comment(self, call, comment_key):
        for name in ("post_comments", "comment_votes"):
            self._remove(name, post_id=comment_key[0], seq=comment_key[1])

    def _delete_post(self, call, post_key):
        del self.tables["posts"][post_key]
        for name in ("post_comments", "post_votes", "comment_votes"):
            self._remove(name, post_id=post_key[0])

    def _delete_flair(self, call, flair_key):
        del self.tables["flairs"][flair_key]
        for post_key in self._find("posts", flair_id=flair_key[0]):
            self.tables["posts"][post_key]["flair_id"] = None

    def _delete_community(self, call, community_key):
        if self._find("flairs", community_id=community_key[0]):
            return "blocked"
        del self.tables["communities"][community_key]
        self._remove("subscriptions", community_id=community_key[0])
        for post_key in self._find("posts", community_id=community_key[0]):
            self._delete_post(call, post_key)
        return None

    def _delete_user(self, call, user_key):
        if any(
            self._find(name, user_id=user_key[0]) for name in ("posts", "post_comments")
        ):
            return "blocked"
        del self.tables["forum_users"][user_key]
        self._remove("subscriptions", user_id=user_key[0])
        for name in ("post_votes", "comment_votes"):
            for key in self._remove(name, user_id=user_key[0]):
                self._rescore(key[1:])
        return None

    def _votes_on(self, rated_key: tuple) -> dict:
        return self.tables["post_votes" if len(rated_key) == 1 else "comment_votes"]

    def _rescore(self, rated_key: tuple) -> None:
        row = self.tables["posts" if len(rated_key) == 1 else "post_comments"].get(
            rated_key, {}
        )
        votes = (
            vote
            for key, vote in self._votes_on(rated_key).items()
            if key[1:] == rated_key
        )
        row["score"] = sum(vote.get("value") or 0 for vote in votes)

    def _find(self, name: str, **filters) -> list[tuple]:
        return [
            key
            for key, row in self.tables[name].items()
            if filters.items() <= row.items()
        ]

    def _remove(self, name: str, **filters) -> list[tuple]:
        return [
            key for key in self._find(name, **filters) if self.tables[name].pop(key)
        ]
