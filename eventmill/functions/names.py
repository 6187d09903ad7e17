"""Helpers for deriving column names from event names and property keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from event suffixes and property keys.
_SUFFIX_CHARS_TO_REMOVE = "_/-*"
_KEY_CHARS_TO_REMOVE = "$ -*:"

# Join keys are shared by all event types, so they are not suffixed.
SHARED_COLUMNS = ("distinct_id", "conversationid")


def suffix_of(event: Column) -> Column:
    """An event's short name: ``Conversation Started`` gives ``consta``."""
    word_prefixes = F.regexp_replace(F.lower(event), r"(?U)\s*(\S{0,3})\S*", "$1")
    return F.translate(word_prefixes, _SUFFIX_CHARS_TO_REMOVE, "")


def normalize_key(key: Column) -> Column:
    """A property key as a plain name: ``Date: Local Time`` gives ``datelocaltime``."""
    return F.translate(F.lower(key), _KEY_CHARS_TO_REMOVE, "")


def property_column_name(event: Column, key: Column) -> Column:
    """Build the column name for an event property. The suffix prevents name collisions when events are joined."""
    name = normalize_key(key)
    return F.when(name.isin(*SHARED_COLUMNS), name).otherwise(
        F.concat(name, suffix_of(event))
    )


def event_suffix(event: str) -> str:
    """Abbreviate an event name to a column suffix. Pure Python equivalent of ``suffix_of``."""
    return "".join(word[:3] for word in event.lower().split()).translate(
        str.maketrans("", "", _SUFFIX_CHARS_TO_REMOVE)
    )


def export_name(event: str, key: str) -> str:
    """Build the column name for an event property. Pure Python equivalent of ``property_column_name``."""
    name = key.lower().translate(str.maketrans("", "", _KEY_CHARS_TO_REMOVE))
    return name if name in SHARED_COLUMNS else name + event_suffix(event)


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def suffix_sql(event: str) -> str:
    """Return the DuckDB equivalent of ``suffix_of``."""
    words = rf"regexp_split_to_array(lower({event}), '\s+')"
    return f"translate(array_to_string([left(w, 3) FOR w IN {words}], ''), '{_SUFFIX_CHARS_TO_REMOVE}', '')"


def property_column_name_sql(event: str, key: str) -> str:
    """Return the DuckDB equivalent of ``property_column_name``."""
    name = f"translate(lower({key}), '{_KEY_CHARS_TO_REMOVE}', '')"
    return f"{name} || CASE WHEN {name} IN {SHARED_COLUMNS} THEN '' ELSE {suffix_sql(event)} END"
