"""DuckDB SQL equivalents of the column expressions, used by each package's `sql` module to build reference queries."""

from tillhouse.schema import DELIVERED_FIELDS

SPACE = r"[\t-\r\x{85}\pZ]"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

FIELDS = ", ".join(DELIVERED_FIELDS)
ROW_HASH = (
    "sha256(concat_ws(chr(31), "
    + ", ".join(f"coalesce({name}, '')" for name in DELIVERED_FIELDS)
    + "))"
)
IS_NET_REVENUE = "(transaction_status = 'Completed' AND dq_flags & 23 = 0)"
IS_RETURNED = "transaction_status = 'Returned'"
IS_CANCELED = "transaction_status = 'Canceled'"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def sum_or_zero(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def sum_money(amount: str = "total_amount", condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(24,2)"


def divide_rounded(dividend: str, divisor: str, kind: str) -> str:
    """Divide a two-decimal value by a count using integer arithmetic, rounding half up to two places."""
    cents = f"(({dividend}) * 100)::HUGEINT"
    rounded = f"sign({cents}) * ((2 * abs({cents}) + {divisor}) // (2 * nullif({divisor}, 0)))"
    return f"(({rounded})::DECIMAL(30,0) * 0.01)::{kind}"


def percent(numerator: str, denominator: str) -> str:
    return divide_rounded(f"100 * {numerator}", denominator, "DECIMAL(5,2)")


def half_even_cents(value: str) -> str:
    is_even_tie = f"abs({value}) % 0.02 = 0.005"
    return f"(CASE WHEN {is_even_tie} THEN trunc({value}, 2) ELSE round({value}, 2) END)::DECIMAL(28,2)"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def normalize_case(text: str) -> str:
    return f"lower({strip(text)})"


def collapse_whitespace(text: str) -> str:
    return f"regexp_replace({strip(text)}, '{SPACE}+', ' ', 'g')"


def clean(text: str) -> str:
    return f"CASE WHEN {normalize_case(text)} NOT IN ('', 'n/a', 'na', 'null', 'none', '-', 'nan', '?') THEN {collapse_whitespace(text)} END"


def title(text: str) -> str:
    runs = rf"regexp_extract_all({text}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    return f"array_to_string(list_transform({runs}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def _normalize_number(text: str) -> str:
    without_currency = strip(f"replace(replace({text}, '€', ''), 'EUR', '')")
    normalized = f"""CASE WHEN regexp_matches({text}, ',[^.]*$') THEN replace(replace({without_currency}, '.', ''), ',', '.')
        ELSE replace({without_currency}, ',', '') END"""
    return f"nullif(regexp_extract({normalized}, '^{NUMBER_PATTERN}$'), '')"


def parse_amount(text: str) -> str:
    return f"TRY_CAST({_normalize_number(text)} AS DECIMAL(18,6))"


def parse_integer(text: str, kind: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc(TRY_CAST({_normalize_number(text)} AS DECIMAL(38,18))) AS {kind})"


def strict_number(text: str, kind: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *{NUMBER_PATTERN} *') THEN TRY_CAST(trim({text}) AS {kind}) END"


def day(text: str, separators: str = "-/.") -> str:
    """Parse a date from a trimmed string whose parts are delimited by one of `separators`."""
    pattern = f"[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|([0-9]{{1,2}}[{separators}]){{2}}[0-9]{{4}}"
    parsed = f"""CASE WHEN regexp_matches({text}, '^[0-9]{{4}}') THEN try_strptime({text}, '%Y-%m-%d')
        ELSE try_strptime({text}, ['%d/%m/%Y', '%m-%d-%Y', '%d.%m.%Y']) END"""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '%0000%' THEN ({parsed})::DATE END"


def extract_hour(time: str) -> str:
    return f"CASE WHEN regexp_full_match({time}, '([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}') THEN {time}[:2]::SMALLINT END"
