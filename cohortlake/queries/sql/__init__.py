"""Reference DuckDB SQL over the raw exports, reproducing the entry points' results for their default arguments.

The statements are written for clarity, not speed, and share no logic with the Spark plans; the tests compare the
two. A statement references another as ``@name`` and calls the parser macros below as ``@name(expr)``.
"""

from __future__ import annotations

import re
from importlib import resources

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NUMBER_PATTERN = r"[+-]?[0-9]{1,9}(\.[0-9]+)?"

_PARSER_MACROS = {
    "time": r"""(case
        when regexp_full_match(@trim(CELL), '[0-9]{1,5}(\.0*)?') then
            case when @trim(CELL)::double between 2 and 99998
                then timestamp '1899-12-30' + to_days(@trim(CELL)::double::int) end
        when regexp_matches(@trim(CELL), '0000') then null
        when regexp_full_match(@trim(CELL), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            then try_strptime(@trim(CELL), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
        when regexp_full_match(@trim(CELL), '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}( [0-9]{2}:[0-9]{2})?')
            then try_strptime(@trim(CELL), ['%d %b %Y %H:%M', '%d %b %Y'])
    end)""",
    "money": "(case when @is_number(CELL) then @trim(CELL)::decimal(12, 2) else 0 end)",
    "whole": "(case when @is_number(CELL) then split_part(@trim(CELL), '.', 1)::int else 0 end)",
    "is_number": f"regexp_full_match(@trim(CELL), '{_NUMBER_PATTERN}')",
    "name_key": "coalesce(regexp_replace(@trim(upper(CELL)), '[ .,''-]', '', 'g'), '')",
    "account": "('CC-' || @pad4(CELL))",
    "pad4": "lpad(nullif(@digits(CELL), ''), greatest(length(@digits(CELL)), 4)::int, '0')",
    "pad5": "lpad(nullif(@digits(CELL), ''), greatest(length(@digits(CELL)), 5)::int, '0')",
    "store_by_id": "(case @digits(CELL) when '41207' then 'Maple Wharf' when '52883' then 'Harbor' end)",
    "store_by_name": """(case when CELL ilike '%maple%' then 'Maple Wharf'
        when CELL ilike '%harbor%' then 'Harbor' end)""",
    "payment_type": """(case when CELL ilike '%cash%' then 'Cash'
        when regexp_matches(CELL, '(?i)card|terminal') then 'Terminal'
        when regexp_matches(CELL, '(?i)bank|stripe') then 'Stripe'
        when CELL ilike '%invoice%' then 'Receivable' else 'Other' end)""",
    "squeeze": f"regexp_replace(lower(coalesce(CELL, '')), '{_WHITESPACE_PATTERN}|[&''-]', '', 'g')",
    "digits": "regexp_replace(CELL::varchar, '[^0-9]', '', 'g')",
    "trim": f"regexp_replace(CELL::varchar, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including intermediate ones."""
    return sorted(
        file.name[:-4]
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = resources.files(__name__).joinpath(f"{cte_name}.sql").read_text()
            ctes[cte_name] = re.sub(
                r"@(\w+)", lambda match: add_cte(match[1]), _expand_parser_macros(sql)
            )
        return cte_name

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} as materialized (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"with {definitions}\nselect * from {name}"


def _expand_parser_macros(sql: str) -> str:
    for name, template in _PARSER_MACROS.items():
        call_pattern = rf"@{name}\(((?:[^()]|\([^()]*\))*)\)"
        sql = re.sub(
            call_pattern, template.replace("\\", r"\\").replace("CELL", r"\g<1>"), sql
        )
    return sql
