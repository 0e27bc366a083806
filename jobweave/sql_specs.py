"""Reference DuckDB queries that specify each job's expected output. They are not designed to scale.

The statements are stored in the `sql` directory next to each job, and tests compare job output against them.
A statement may select from another by its file name, and may chain the `.$nfkc`, `.$clean` and `.$ascii_lower`
macros onto a string expression. If its first line is `-- with <name> as <other>`, its dependencies read `<name>`
instead of `<other>`.
"""

import re
import string
import unicodedata
from functools import cache
from pathlib import Path

# DuckDB supports NFC but not NFKC, so these characters, which suffice for Japanese postings, are replaced first.
_COMPATIBILITY_CHARACTERS = "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}…㈱㈲" + "".join(
    map(chr, range(0xFF01, 0xFFA0))
)


def list_specifications() -> list[str]:
    """List the names of all SQL statements, including those used only as dependencies."""
    return sorted(_load_statements())


def build_specification_query(name: str) -> str:
    """Build a self-contained query over the input tables from a job's SQL statement."""
    return _inline_dependencies(_load_statements()[name])


def _inline_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as CTEs and expand the text macros."""
    statements = dict(_load_statements())
    if override := re.match(r"-- with (\w+) as (\w+)", statement):
        statements[override[2]] = f"SELECT * FROM {override[1]}"
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in statements and name not in ctes:
                collect_dependencies(statements[name])
                ctes[name] = statements[name]

    collect_dependencies(statement)
    ctes["job"] = statement
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return string.Template(
        f"WITH {cte_definitions}\nSELECT * FROM job"
    ).safe_substitute(_build_text_macros())


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _build_text_macros() -> dict[str, str]:
    nfkc_forms = {
        character: unicodedata.normalize("NFKC", character)
        for character in _COMPATIBILITY_CHARACTERS
    }
    char_map = {
        character: form.replace("'", "''")
        for character, form in nfkc_forms.items()
        if len(form) == 1
    }
    replace_calls = [
        f"replace('{character}', '{form}')"
        for character, form in nfkc_forms.items()
        if len(form) > 1
    ]
    nfkc = ".".join(
        [
            *replace_calls,
            f"translate('{''.join(char_map)}', '{''.join(char_map.values())}')",
            "nfc_normalize()",
        ]
    )
    return {
        "nfkc": nfkc,
        "clean": nfkc + r".regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ').nullif('')",
        "ascii_lower": f"translate('{string.ascii_uppercase}', '{string.ascii_lowercase}')",
    }
