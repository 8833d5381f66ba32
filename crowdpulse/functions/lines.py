"""Templates and expressions for rendering user feed lines."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

# Feed line templates, the fallback for a missing user id, and the placeholder for null values.
REACTION_LINE = "Received: {emoji_type} from {user_id} in {cluster_id}"
CONNECTED_LINE = "{user_id} has connected to the system."
DISCONNECTED_LINE = "{user_id} has disconnected from the system."
UNKNOWN_USER = "unknown_user"
NULL_TEXT = "None"


def render_template(template: str) -> Column:
    """Replace each `{name}` placeholder with the verbatim value of the matching column."""
    parts = []
    for literal, col_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if col_name:
            parts.append(coalesce(col(col_name), lit(NULL_TEXT)))
    return concat(*parts)


def user_or_unknown(user_id: Column | str = "user_id") -> Column:
    """Return the user id for a feed request, falling back to `UNKNOWN_USER` if null."""
    return coalesce(user_id, lit(UNKNOWN_USER))
