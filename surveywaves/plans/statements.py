"""Load the DuckDB SQL statements stored alongside the queries.

A statement declares the statements it reads as tables with lines like `-- uses: a, b`. Two macros are
available: `TEXT_KEY(column)` normalises text into a key, and `AS_NUMBER(column)` parses an answer as a number.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# DuckDB has no NFKD normalisation, so common compatibility characters are replaced before accents are stripped.
TEXT_KEY_SQL = r"""trim(regexp_replace(regexp_replace(strip_accents(
    replace(replace(translate(lower({0}), 'ºª¹²³™…，' || chr(160), 'oa123    '), '½', '12'), 'ﬁ', 'fi')
), '[^\x00-\x7f]', '', 'g'), '[^a-z0-9]+', ' ', 'g'))"""

AS_NUMBER_SQL = r"""CASE WHEN regexp_full_match({0}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
    THEN regexp_replace({0}, '[\s\v]', '', 'g')::DOUBLE END"""

_SQL_MACROS = {"TEXT_KEY": TEXT_KEY_SQL, "AS_NUMBER": AS_NUMBER_SQL}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        ", ".join(re.findall(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def statement(*names: str, body: str | None = None) -> str:
    """Build self-contained SQL over the input tables, with the named statements and their dependencies as CTEs.

    The main query is `body` if given, otherwise a `SELECT *` from the last named statement.
    """
    cte_names = dict.fromkeys(
        dep for name in names for dep in _resolve_dependencies(name)
    )
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})" for cte_name in cte_names
    )
    sql = f"WITH {ctes}\n{body or f'SELECT * FROM {names[-1]}'}"
    return re.sub(
        rf"({'|'.join(_SQL_MACROS)})\((\w+)\)",
        lambda match: _SQL_MACROS[match[1]].format(match[2]),
        sql,
    )
