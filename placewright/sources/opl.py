"""Parse and write OPL relations, one per line, such as ``r7 Ttype=site Mw20@outer,n5@entrance``."""

import re

from pyspark.sql import DataFrame

from placewright import storage
from placewright.frames import project
from placewright.functions.text import case_when, quote
from placewright.functions.times import epoch_seconds, iso_time

# Characters that OPL escapes as %<hex code point>%.
_RESERVED_CHARS = r"[,=@%\p{Cc}\p{Z}]"


def _extract_field(prefix: str) -> str:
    return f"regexp_extract(line, ' {prefix}([^ ]*)')"


def _extract_tag_value(key: str) -> str:
    pattern = quote(f"(?<![^,]){re.escape(key)}=([^,]*)")
    return f"nullif(regexp_extract({_extract_field('T')}, {pattern}), '')"


def parse_members(lines: DataFrame) -> DataFrame:
    """Explode each relation line into one row per member, with its ``position`` in the line.

    Adds ``relation_id``, ``relation_type``, ``site_type``, ``member_id`` and ``member_role``.
    Escaped spaces in roles are decoded; all other escape sequences are left unchanged.
    """
    relations = project(
        lines.filter("startswith(line, 'r')"),
        "* EXCEPT (line)",
        relation_id="concat('osm:relation/', regexp_extract(line, '^r([0-9]*)'))",
        relation_type=_extract_tag_value("type"),
        site_type=_extract_tag_value("site"),
        members=f"array_remove(split({_extract_field('M')}, ','), '')",
    )
    members = relations.selectExpr(
        "* EXCEPT (members)", "posexplode_outer(members) AS (n, member)"
    )
    prefix = case_when(
        ("startswith(member, 'n')", "'osm:node/'"),
        ("startswith(member, 'w')", "'osm:way/'"),
        otherwise="'osm:relation/'",
    )
    return project(
        members.filter("member IS NOT NULL"),
        "* EXCEPT (n, member)",
        position="n + 1",
        member_id=f"concat({prefix}, regexp_extract(member, '^[nwr]([0-9]*)'))",
        member_role="nullif(replace(replace(split_part(member, '@', 2), '%20%', ' '), '%20', ' '), '')",
    )


def _escape(text: str) -> str:
    characters = f"regexp_extract_all({text}, '(?s).', 0)"
    escaped_char = (
        f"IF(c RLIKE r'{_RESERVED_CHARS}', format_string('%%%x%%', ascii(c)), c)"
    )
    escaped_text = f"array_join(transform({characters}, c -> {escaped_char}), '')"
    return (
        f"IF({text} RLIKE r'{_RESERVED_CHARS}', {escaped_text}, coalesce({text}, ''))"
    )


def relation_line_expr() -> str:
    """Build SQL to serialise a relation row as an OPL line, omitting null metadata."""
    non_null_tags = "map_entries(map_filter(tags, (k, v) -> v IS NOT NULL))"
    tags = f"transform({non_null_tags}, e -> concat({_escape('e.key')}, '=', {_escape('e.value')}))"
    members = f"transform(members, m -> concat(left(m.type, 1), m.ref, '@', {_escape('m.role')}))"
    fields = {
        "r": "relation_id",
        "v": "version",
        "t": iso_time(epoch_seconds("edited_at")),
        "T": f"array_join({tags}, ',')",
        "M": f"array_join({members}, ',')",
    }
    fields_sql = ", ".join(
        f"concat('{prefix}', {value})" for prefix, value in fields.items()
    )
    return f"concat_ws(' ', {fields_sql})"


def write_lines(lines: DataFrame, output_path: str) -> None:
    """Write the ``line`` column as text, partitioned by ``region``."""
    with storage.publishing(lines.sparkSession, output_path) as staging_path:
        output_df = lines.select("region", "line").hint("rebalance", "region")
        output_df.write.partitionBy("region").text(staging_path)
