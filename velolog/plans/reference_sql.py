"""Reference SQL (DuckDB dialect) that states what a batch job returns.

Each ``sql/<job>.sql`` runs over views named after the input tables and
returns the rows the job of the same name returns, computed by the most
direct formulation: whole-stream window functions, an as-of join and plain
aggregates. Tests run both and compare the results. ``{lines}`` in a file
stands for the shared line-parsing fragment ``sql/_lines.sql`` over
``bike_logs``; ``{topic_lines}`` and ``{pending_staged_lines}`` stand for the
same fragment over decoded topic records and pending staged lines, and
``{landed_screening}`` for ``sql/_landed.sql``, readings screened as lines land.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Streaming jobs whose final result over the whole input equals a batch job's.
SAME_RESULT = {
}
LINES_FRAGMENT = "{lines}"
# The same parsing over other line sources: decoded topic records, and the
# staged lines of rides the ride table lacks (which keep their ride_id).
LINE_SOURCES = {
    "{topic_lines}": """lines AS (
    SELECT DISTINCT CAST("partition" AS BIGINT) AS source_id, "offset" AS seq, json_extract_string(text, '$.log') AS log
    FROM (SELECT "partition", "offset", value, try(decode(value)) AS text FROM log_envelopes)
    WHERE value IS NOT NULL AND text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT'
      AND json_type(text, '$.log') = 'VARCHAR'
),""",
    "{pending_staged_lines}": """lines AS (
    SELECT DISTINCT ride_id, source_id, seq, log FROM staged_logs
    WHERE ride_id NOT IN (SELECT ride_id FROM rides)
),""",
}


def _fragment(lines_source: str | None = None) -> str:
    text = (SQL_DIR / "_lines.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.startswith("-- fragment"))
    if lines_source is None:
        return text
    first_cte_end = text.index("),\n") + 3
    return lines_source + "\n" + text[first_cte_end:]


def names() -> list[str]:
    files = [p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_")]
    return sorted(files + list(SAME_RESULT))


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{SAME_RESULT.get(name, name)}.sql").read_text()
    for placeholder, source in LINE_SOURCES.items():
        text = text.replace(placeholder, _fragment(source))
    text = text.replace("{landed_screening}", (SQL_DIR / "_landed.sql").read_text())
    return text.replace(LINES_FRAGMENT, _fragment())


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
