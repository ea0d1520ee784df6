"""Column expressions that cut a Common Log Format line into its fields.

Every function here returns a native Spark `Column`, so parsing stays inside
whole-stage code generation; no Python runs per line.

A line is split at every single space. Leading empty tokens and empty tokens
between two adjacent spaces stay, trailing ones are dropped, an empty line is
one empty token and a line of only spaces has none. Fields are then taken by
position:

    0         1 2 3                       4       5         6      7          8        9
    <visitor> - - [<dd/MMM/yyyy>:HH:mm:ss <zone>] "<method> <url>  HTTP/1.0"  <status> <bytes>
    <visitor> - - [<dd/MMM/yyyy>:HH:mm:ss <zone>] "<method> <url>" <status>   <bytes>
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from loglens.schema import (
    INVALID, OVERLONG, PARSED, SHORT, WITH_PROTOCOL, WITHOUT_PROTOCOL,
)

# Characters stripped from both ends of the URL and the status: every code point
# from U+0000 to U+0020 (controls, tab, line breaks and the space itself).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str) -> Column:
    """Tokens of a line: split at single spaces, trailing empty tokens dropped."""
    line = _col(line)
    kept = F.rtrim(line)  # Spark's rtrim removes trailing U+0020 only
    # Emptiness is tested by comparison, which checks the byte length, where
    # length() would count the characters of every line.
    only_spaces = (line != F.lit("")) & (kept == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(kept, " ")
    )


def token(tokens: Column | str, i: int) -> Column:
    """The i-th token (0-based), or null when the line is shorter."""
    return F.get(_col(tokens), i)


def strip_controls(s: Column) -> Column:
    """Remove characters up to U+0020 from both ends of a string."""
    return F.btrim(s, F.lit(CONTROL_AND_SPACE))


def line_class(token_count: Column | str, tokens: Column | str) -> Column:
    """One of short, overlong, invalid or parsed, from the tokens alone.

    A 9- or 10-token line is invalid when its fields cannot be cut out: the
    time token has no ':' or starts with one, the method token is empty, or
    a 9-token line has an empty URL token.
    """
    n = _col(token_count)
    t = _col(tokens)
    unparseable = (
        (F.instr(token(t, 3), ":") < 2)
        | (token(t, 5) == "")
        | ((n == WITHOUT_PROTOCOL) & (token(t, 6) == ""))
    )
    return (
        F.when(n < WITHOUT_PROTOCOL, F.lit(SHORT))
        .when(n > WITH_PROTOCOL, F.lit(OVERLONG))
        .when(unparseable, F.lit(INVALID))
        .otherwise(F.lit(PARSED))
    )


def visitor_of(tokens: Column | str) -> Column:
    """Host name or address: the first token, verbatim."""
    return token(tokens, 0)


def date_of(tokens: Column | str) -> Column:
    """Day as logged: the time token from its second character up to its first ':'."""
    return F.substr(F.substring_index(token(tokens, 3), ":", 1), F.lit(2))


def method_of(tokens: Column | str) -> Column:
    """Request method: the sixth token less its opening quote."""
    return F.substr(token(tokens, 5), F.lit(2))


def url_of(token_count: Column | str, tokens: Column | str) -> Column:
    """Request target: stripped with the protocol, else less its last character."""
    u = token(tokens, 6)
    return F.when(_col(token_count) == WITH_PROTOCOL, strip_controls(u)).otherwise(
        F.left(u, F.length(u) - 1)
    )


def status_of(token_count: Column | str, tokens: Column | str) -> Column:
    """HTTP status as text: the token after the request, stripped."""
    return strip_controls(
        F.when(_col(token_count) == WITH_PROTOCOL, token(tokens, 8)).otherwise(
            token(tokens, 7)
        )
    )


def corrupt_text(token_count: Column | str, line: Column | str) -> Column:
    """`<token count> - <tokens joined by spaces>`, the text a corrupt line is kept as.

    Joining the tokens again gives the line less its trailing spaces, so the
    line is right-trimmed instead of split and joined.
    """
    return F.concat(
        _col(token_count).cast("string"), F.lit(" - "), F.rtrim(_col(line))
    )
