"""Table specs for the forum's eight tables and three export-only files."""

from tallyhouse.model.spec import (
    BIGINT,
    BOOLEAN,
    INT,
    NOW,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    Field,
    ForeignKey,
    OnDelete,
    TableSpec,
    fields,
)

VOTE_VALUES = (-1, 1)

_ID = Field("id", BIGINT, required=True)
_USER_ID = Field("user_id", BIGINT, required=True)
_COMMUNITY_ID = Field("community_id", BIGINT, required=True)
_POST_ID = Field("post_id", BIGINT, required=True)
_SEQ = Field("seq", BIGINT, required=True)
_CREATED_AT = Field("created_at", TIMESTAMP, default=NOW)
_SCORE = Field("score", BIGINT, default=0)
_VALUE = Field("value", SMALLINT, allowed=VOTE_VALUES)
_VOTED_AT = Field("voted_at", TIMESTAMP, default=NOW)

USERS = TableSpec(
    "forum_users",
    "The members of the forum.",
    (
        _ID,
        Field("username", TEXT, required=True, max_length=50),
        Field("email", TEXT, max_length=100),
        Field("password_hash", TEXT, max_length=128),
        _CREATED_AT,
        Field("status", TEXT, max_length=20, default="active"),
        Field("karma", BIGINT, default=0),
    ),
    key=("id",),
    identity=True,
    unique=("username",),
)

COMMUNITIES = TableSpec(
    "communities",
    "The sections of the forum.",
    (
        _ID,
        Field("name", TEXT, required=True, max_length=50),
        Field("description", TEXT, max_length=255),
        _CREATED_AT,
        Field("is_private", BOOLEAN, default=False),
        Field("subscribers_count", BIGINT, default=0),
    ),
    key=("id",),
    identity=True,
    unique=("name",),
)

FLAIRS = TableSpec(
    "flairs",
    "The labels that a community offers for its posts.",
    (
        _ID,
        _COMMUNITY_ID,
        Field("text", TEXT, max_length=50),
        Field("color", TEXT, max_length=20),
    ),
    key=("id",),
    identity=True,
    foreign_keys=(ForeignKey(("community_id",), COMMUNITIES),),
)

POSTS = TableSpec(
    "posts",
    "What members post to communities, with the last saved total of the votes.",
    (
        _ID,
        _USER_ID,
        _COMMUNITY_ID,
        Field("flair_id", BIGINT),
        Field("title", TEXT, max_length=255),
        Field("content", TEXT),
        Field("type", TEXT, max_length=20),
        _CREATED_AT,
        _SCORE,
    ),
    key=("id",),
    identity=True,
    foreign_keys=(
        ForeignKey(("user_id",), USERS),
        ForeignKey(("community_id",), COMMUNITIES, OnDelete.CASCADE),
        ForeignKey(("flair_id",), FLAIRS, OnDelete.SET_NULL),
    ),
)

COMMENTS = TableSpec(
    "post_comments",
    "Comments, numbered within their post, with the last saved total of the votes.",
    (
        _POST_ID,
        _SEQ,
        _USER_ID,
        Field("content", TEXT),
        _CREATED_AT,
        _SCORE,
        Field("depth", INT, default=0),
    ),
    key=("post_id", "seq"),
    foreign_keys=(
        ForeignKey(("user_id",), USERS),
        ForeignKey(("post_id",), POSTS, OnDelete.CASCADE),
    ),
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    "Which members follow which communities, and since when.",
    (_USER_ID, _COMMUNITY_ID, Field("since", TIMESTAMP, default=NOW)),
    key=("user_id", "community_id"),
    foreign_keys=(
        ForeignKey(("user_id",), USERS, OnDelete.CASCADE),
        ForeignKey(("community_id",), COMMUNITIES, OnDelete.CASCADE),
    ),
)

POST_VOTES = TableSpec(
    "post_votes",
    "Each member's current vote on a post.",
    (_USER_ID, _POST_ID, _VALUE, _VOTED_AT),
    key=("user_id", "post_id"),
    foreign_keys=(
        ForeignKey(("user_id",), USERS, OnDelete.CASCADE),
        ForeignKey(("post_id",), POSTS, OnDelete.CASCADE),
    ),
)

COMMENT_VOTES = TableSpec(
    "comment_votes",
    "Each member's current vote on a comment.",
    (_USER_ID, _POST_ID, _SEQ, _VALUE, _VOTED_AT),
    key=("user_id", "post_id", "seq"),
    foreign_keys=(
        ForeignKey(("user_id",), USERS, OnDelete.CASCADE),
        ForeignKey(("post_id",), POSTS, OnDelete.CASCADE, implied=True),
        ForeignKey(("post_id", "seq"), COMMENTS, OnDelete.CASCADE),
    ),
)

FORUM = (
    USERS,
    COMMUNITIES,
    FLAIRS,
    POSTS,
    COMMENTS,
    SUBSCRIPTIONS,
    POST_VOTES,
    COMMENT_VOTES,
)
"""The forum's tables, parents first."""

VOTES = TableSpec(
    "votes",
    "Both kinds of vote in one file: a null seq marks a vote on the post itself.",
    (_USER_ID, _POST_ID, Field("seq", BIGINT), _VALUE, _VOTED_AT),
    key=("user_id", "post_id", "seq"),
)

CALLS = TableSpec(
    "forum_calls",
    "Unchecked requests to change the forum, delivered at least once and in any order.",
    (
        Field("event_id", BIGINT, required=True),
        Field("op", TEXT, required=True),
        Field("called_at", TIMESTAMP, required=True),
        *fields(
            user_id=BIGINT,
            community_id=BIGINT,
            flair_id=BIGINT,
            post_id=BIGINT,
            seq=BIGINT,
        ),
        _VALUE,
        *fields(title=TEXT, content=TEXT),
    ),
    key=("event_id",),
    redelivered=True,
)

USER_CHANGES = TableSpec(
    "user_changes",
    "Unchecked changes to members' names and statuses, in which a null keeps the value as it is.",
    (
        Field("change_id", BIGINT, required=True),
        Field("user_id", BIGINT),
        Field("changed_at", TIMESTAMP, required=True),
        Field("username", TEXT, max_length=50),
        Field("status", TEXT, max_length=20),
    ),
    key=("change_id",),
    redelivered=True,
)

EXPORT = (
    USERS,
    COMMUNITIES,
    FLAIRS,
    POSTS,
    COMMENTS,
    SUBSCRIPTIONS,
    VOTES,
    CALLS,
    USER_CHANGES,
)
"""The source files in the forum's export."""

CALL_ORDER = ("called_at", "event_id")
"""The order in which calls are applied, regardless of arrival order."""

REQUIRED_ARGUMENTS = {
    "vote": ("user_id", "post_id"),
    "unvote": ("user_id", "post_id"),
    "add_post": ("user_id", "community_id"),
    "add_comment": ("user_id", "post_id"),
    "subscribe": ("user_id", "community_id"),
    "unsubscribe": ("user_id", "community_id"),
    "delete_post": ("post_id",),
    "delete_comment": ("post_id", "seq"),
    "delete_user": ("user_id",),
    "delete_community": ("community_id",),
    "delete_flair": ("flair_id",),
}
"""The required columns for each supported call type."""
