"""Log line formatting and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, null_if_empty, empty_if_null

# Matches a trace id in a log line; group 1 captures the id.
TRACE_ID_PATTERN = r'(?:trace_id|traceID|traceid)"?[:=]"?([0-9a-fA-F]{32})'

# Matches any variant of the trace id prefix added by the logger. The prefix is not part of the log message.
_TRACE_ID_PREFIX_PATTERN = r"(?i)\Atrace_?id[:=] ?[0-9a-f]++(?: |\z)"

# Matches a full ASCII alphanumeric token that contains a digit. The lookbehind and the possessive
# quantifiers keep matching time linear in the line length.
_WORD_WITH_DIGIT_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def extract_trace_id(line: ColumnOrName) -> Column:
    """Return the first trace id in the line in lowercase, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(line, TRACE_ID_PATTERN, 1)), F.lit(""))


def strip_trace_prefix(line: ColumnOrName) -> Column:
    return F.regexp_replace(line, _TRACE_ID_PREFIX_PATTERN, "")


def extract_line_template(line: ColumnOrName) -> Column:
    """Replace every token that contains a digit, such as a number or id, with `#`."""
    return F.regexp_replace(line, _WORD_WITH_DIGIT_PATTERN, "#")


def render_body(message: ColumnOrName, trace_id: ColumnOrName) -> Column:
    """Prefix the message with the active trace id, if there is one."""
    return F.concat_ws(
        " ", F.concat(F.lit("trace_id="), null_if_empty(trace_id)), message
    )


def format_log_line(
    severity_text: ColumnOrName, context: ColumnOrName, message: ColumnOrName
) -> Column:
    """Format as `[SEVERITY] [context] message`. Without a context, its brackets are omitted but both spaces remain."""
    context_tag = empty_if_null(
        F.concat(F.lit("["), null_if_empty(context), F.lit("]"))
    )
    return F.concat(
        F.lit("["), severity_text, F.lit("] "), context_tag, F.lit(" "), message
    )
