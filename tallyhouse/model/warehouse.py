"""The forum star schema: six dimensions and three fact tables. ``sub`` refers to a community."""

from tallyhouse.model.spec import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    TableSpec,
    fields,
)

DIM_DATE = TableSpec(
    "dim_date",
    "One row per calendar day, keyed by its yyyyMMdd number.",
    fields(date_key=INT, date_value=DATE, year=INT, month=INT, day=INT),
    key=("date_key",),
)

DIM_USER = TableSpec(
    "dim_user",
    "One row per member, without email or password hash.",
    fields(user_key=BIGINT, user_id=BIGINT, username=TEXT, status=TEXT),
    key=("user_key",),
)

DIM_SUB = TableSpec(
    "dim_sub",
    "One row per community.",
    fields(sub_key=BIGINT, sub_id=BIGINT, name=TEXT, is_private=BOOLEAN),
    key=("sub_key",),
)

DIM_FLAIR = TableSpec(
    "dim_flair",
    "One row per flair.",
    fields(flair_key=BIGINT, flair_id=BIGINT, sub_id=BIGINT, text=TEXT),
    key=("flair_key",),
)

DIM_POST = TableSpec(
    "dim_post",
    "One row per post, with the natural ids of its author, community and flair.",
    fields(
        post_key=BIGINT,
        post_id=BIGINT,
        title=TEXT,
        type=TEXT,
        created_date_key=INT,
        user_id=BIGINT,
        sub_id=BIGINT,
        flair_id=BIGINT,
    ),
    key=("post_key",),
)

DIM_COMMENT = TableSpec(
    "dim_comment",
    "One row per comment, with a single surrogate for its two-column key.",
    fields(
        comment_key=BIGINT,
        post_id=BIGINT,
        seq=BIGINT,
        user_id=BIGINT,
        created_date_key=INT,
    ),
    key=("comment_key",),
)

FACT_POST_VOTE = TableSpec(
    "fact_post_vote",
    "One row per vote on a post; user_key is the voter.",
    fields(
        date_key=INT,
        user_key=BIGINT,
        sub_key=BIGINT,
        post_key=BIGINT,
        flair_key=BIGINT,
        vote_value=SMALLINT,
        vote_count=BIGINT,
    ),
    key=("user_key", "post_key"),
    sort_by=("date_key",),
)

FACT_COMMENT_VOTE = TableSpec(
    "fact_comment_vote",
    "One row per vote on a comment; user_key is the voter.",
    fields(
        date_key=INT,
        user_key=BIGINT,
        sub_key=BIGINT,
        post_key=BIGINT,
        comment_key=BIGINT,
        vote_value=SMALLINT,
        vote_count=BIGINT,
    ),
    key=("user_key", "comment_key"),
    sort_by=("date_key",),
)

FACT_POST_DAILY = TableSpec(
    "fact_post_daily",
    "One row per post: its stored score, and the comments and votes of the day it was created.",
    fields(
        date_key=INT,
        sub_key=BIGINT,
        post_key=BIGINT,
        user_key=BIGINT,
        flair_key=BIGINT,
        post_score=BIGINT,
        comment_count=BIGINT,
        vote_count=BIGINT,
    ),
    key=("post_key",),
    sort_by=("date_key",),
)

DIMENSIONS = (DIM_DATE, DIM_USER, DIM_SUB, DIM_FLAIR, DIM_POST, DIM_COMMENT)
FACTS = (FACT_POST_VOTE, FACT_COMMENT_VOTE, FACT_POST_DAILY)
WAREHOUSE = (*DIMENSIONS, *FACTS)

# The SCD Type 2 user dimension and its fact table have their own surrogate keys and are not part
# of a full load.
DIM_USER_HISTORY = TableSpec(
    "dim_user_history",
    "One row per version of a member; a null time is open, and valid_to is exclusive.",
    fields(
        user_key=BIGINT,
        user_id=BIGINT,
        version=INT,
        username=TEXT,
        status=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    key=("user_key",),
)

FACT_USER_CALLS = TableSpec(
    "fact_user_calls",
    "One row per call; user_key is the version of its user that held when it was made.",
    fields(
        event_id=BIGINT,
        date_key=INT,
        op=TEXT,
        user_id=BIGINT,
        user_key=BIGINT,
        status=TEXT,
        current_status=TEXT,
    ),
    key=("event_id",),
    sort_by=("date_key",),
)
