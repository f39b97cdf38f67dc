"""Spark parser options and validation regexes for the catalog's CSV format."""

# Embedded quotes are doubled and backslashes are literal. By default, the parser also
# treats NUL as an escape character and drops it from quoted text.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Comma-separated UTF-8 with a header. Whitespace is preserved.
CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'


def escape_regex_char(character: str) -> str:
    """Return a regex that matches the character literally, even if it is a metacharacter."""
    return rf"\x{{{ord(character):x}}}"


def build_field_pattern(delimiter: str) -> str:
    """Build a regex for a field that is either quoted or has no quote, delimiter or line break.

    The regex never backtracks, so it matches any field length in linear time and constant stack.
    """
    return rf'(?>{UNCLOSED_FIELD_PATTERN}"|[^"{escape_regex_char(delimiter)}\r\n]*+)'


FIELD_PATTERN = build_field_pattern(",")
