"""Character classes shared by the parsers.

Patterns are written once for Spark (Java regex) and, where a test checks a
parser against DuckDB, once for DuckDB (RE2).  Both read ``\\x0B`` as the
vertical tab.
"""

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
# The no-break space is deliberately not in it.
ASCII_WS = r"[ \t\n\x0B\f\r]"

# Whitespace as Python's str.strip() sees it (Unicode White_Space plus the
# four ASCII information separators); the page extractor strips with it.
UNICODE_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
