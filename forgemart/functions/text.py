"""Expressions on names, descriptions and commit messages. Lengths count Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for a missing author and description, and the length of a message preview.
UNKNOWN_AUTHOR = "unknown"
NO_DESCRIPTION = "No description"
PREVIEW_LENGTH = 200

BOT_SUFFIX = "[bot]"


def first_line(text: Column | str) -> Column:
    """Return the text before the first line feed, preserving any trailing carriage return."""
    return F.substring_index(text, "\n", 1)


def message_preview(message: Column | str) -> Column:
    return F.substring(message, 1, PREVIEW_LENGTH)


def description_or_default(description: Column | str) -> Column:
    """Replace a null description with a placeholder. Empty strings are unchanged."""
    return F.coalesce(description, F.lit(NO_DESCRIPTION))


def is_bot(author: Column) -> Column:
    return author.endswith(BOT_SUFFIX)


def is_named_author(author: Column) -> Column:
    """Check that the author is not null, empty, the unknown placeholder or a bot."""
    return author.isNotNull() & ~author.isin("", UNKNOWN_AUTHOR) & ~is_bot(author)


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null text yields an empty array."""
    normalized = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
