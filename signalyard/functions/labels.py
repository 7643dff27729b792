"""Helpers for label and attribute sets, stored as JSON strings in tables and used as string maps in operators."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column, let, empty_if_null

LABELS_TYPE = "map<string,string>"


def parse_labels(labels_json: ColumnOrName) -> Column:
    return F.from_json(labels_json, LABELS_TYPE)


def get_json_label(labels_json: ColumnOrName, key: str) -> Column:
    """Extract one label from a JSON string, or null if it is missing. Cheaper than parsing the whole map."""
    if re.fullmatch(r"[\w.-]+", key):
        return F.get_json_object(labels_json, f"$['{key}']")
    return parse_labels(labels_json)[key]


def sorted_entries(labels: ColumnOrName) -> Column:
    """Return the map entries sorted by key. Unlike a map, they can be compared and used as a join or partition key."""
    return F.sort_array(F.map_entries(labels))


def label_text(labels: ColumnOrName) -> Column:
    """Format labels as comma-separated `key=value` pairs sorted by key, or an empty string if there are none."""
    pairs = F.transform(
        sorted_entries(labels),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return F.concat_ws(",", pairs)


def build_label_map(values: Mapping[str, Column]) -> Column:
    """Build a map column, omitting null values."""
    label_map = F.create_map(
        *(item for key, value in values.items() for item in (F.lit(key), value))
    )
    return F.map_filter(label_map, lambda _, value: value.isNotNull())


def set_labels(labels: ColumnOrName, updates: Mapping[str, Column]) -> Column:
    """Add or overwrite the given labels. A null value removes the label."""
    unchanged_labels = F.map_filter(labels, lambda key, _: ~key.isin(*updates))
    return F.map_concat(unchanged_labels, build_label_map(updates))


def sanitize_label_name(name: ColumnOrName) -> Column:
    """Replace every character other than an ASCII letter or digit with an underscore."""
    return F.regexp_replace(name, r"\W", "_")


def resolve_key_conflicts(candidates: Column) -> Column:
    """Build a map from `array<struct<key, ..., value>>`, keeping the struct that sorts last for each key.

    The fields between `key` and `value` therefore determine precedence.
    """

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"]),
        )

    deduplicated = let(F.sort_array(candidates), keep_last_per_key)
    return F.map_from_entries(
        F.transform(deduplicated, lambda entry: F.struct(entry["key"], entry["value"]))
    )


def format_legend(labels: ColumnOrName, template: str) -> Column:
    """Substitute the `{{label}}` placeholders in a legend template. Missing labels render as empty strings."""
    parts = re.split(r"\{\{\s*(.+?)\s*\}\}", template)
    return F.concat(
        *(
            empty_if_null(to_column(labels)[part]) if i % 2 else F.lit(part)
            for i, part in enumerate(parts)
        )
    )
