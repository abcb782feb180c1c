"""Text cleaning: Unicode-aware trimming and text of HTML fragments."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as hand-edited spreadsheets contain it: ASCII space and controls,
# every Unicode space separator (including U+3000) and NEL.
SPACE_CLASS = r"[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]"
EDGE_SPACE = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"

ENTITY = r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);"

# A tag whose attributes may hold '>' in quotes, or anything in angle brackets if a quote isn't closed.
TAG = r"""(?s)<!--.*?-->|<(?:[^'">]++|"[^"]*+"|'[^']*+')*+>|<[^>]*>"""

# The entities that the SQL form decodes; '&amp;' goes last so an escaped
# entity such as '&amp;lt;' decodes once, to '&lt;'.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
                 ("&nbsp;", " "), ("&amp;", "&")]


def strip_spaces(value: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(value, EDGE_SPACE, "")


def _entity_text(entity: Column) -> Column:
    """The character that one entity stands for; an unknown entity stays as it is."""
    named = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'", "nbsp": " "}
    names = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])
    hexadecimal = F.conv(F.regexp_extract(entity, "^&#[xX](.*);$", 1), 16, 10)
    code = F.coalesce(F.regexp_extract(entity, "^&#([0-9]+);$", 1).try_cast("int"), hexadecimal.try_cast("int"))
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code)), 8, "0")), "UTF-32")
    return F.coalesce(character, F.try_element_at(names, F.regexp_extract(entity, "^&(.*);$", 1)), entity)


def decode_entities(value: Column) -> Column:
    """Named and numeric HTML entities as the characters they stand for, each decoded once."""
    found = F.transform(F.regexp_extract_all(value, F.lit(ENTITY), 0), _entity_text)
    pieces = F.zip_with(F.split(value, ENTITY, -1), found, lambda text, char: F.concat(text, F.coalesce(char, F.lit(""))))
    return F.when(value.contains("&"), F.array_join(pieces, "")).otherwise(value)


def html_text(fragment: Column) -> Column:
    """Visible text of an HTML fragment: tags removed, entities decoded, trimmed."""
    no_tags = F.regexp_replace(fragment, TAG, "")
    return strip_spaces(decode_entities(no_tags))


def html_text_sql(expr: str) -> str:
    """DuckDB form of :func:`html_text`."""
    out = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    for entity, char in HTML_ENTITIES:
        quoted = char.replace("'", "''")
        out = f"replace({out}, '{entity}', '{quoted}')"
    return f"regexp_replace({out}, '{EDGE_SPACE}', '', 'g')"
