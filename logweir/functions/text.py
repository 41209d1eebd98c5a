"""String expressions for log lines: missing values, tokenisation and numeric parsing."""

from __future__ import annotations

from logweir.functions.syntax import case_when, literal, matches

_TRIM_CHARS = literal("".join(map(chr, range(0x21))))
_TAB = literal("\t")
_PADDING = r"[\x00-\x20]*+"
_WORD = r"(?>[!-~]+)"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces and control characters."""
    return f"btrim({text}, {_TRIM_CHARS})"


def is_present(text: str) -> str:
    """Check that a field has a value; CDNs log missing values as an empty string or a dash."""
    return f"({text} IS NOT NULL AND {text} <> '' AND {text} <> '-')"


def null_if_missing(text: str) -> str:
    """Replace an empty string or a dash with null."""
    return f"if({is_present(text)}, {text}, NULL)"


def is_data_line(line: str = "line") -> str:
    """Check that a line is neither blank nor a ``#`` comment."""
    data_line_pattern = literal(f"^{_PADDING}[^#]")
    # Fast path: comparing the first byte avoids the regex for nearly every line.
    return f"({line} >= '%' OR {line} RLIKE {data_line_pattern})"


def split_on_tabs(line: str) -> str:
    """Split a line on tabs, preserving empty tokens."""
    return f"split({line}, {_TAB})"


def split_on_whitespace(line: str) -> str:
    """Trim a line and split it on runs of ASCII whitespace.

    Splitting on a single character is about three times faster than splitting on a regex, so
    lines of ASCII words delimited by single spaces or single tabs take a fast path.
    """
    whitespace_pattern = literal(r"\s+")
    return case_when(
        [
            (matches(line, rf"{_WORD}(?: {_WORD})*+"), f"split({line}, ' ')"),
            (matches(line, rf"{_WORD}(?:\t{_WORD})*+"), split_on_tabs(line)),
        ],
        f"split({trim_whitespace(line)}, {whitespace_pattern})",
    )


def unquoted(text: str) -> str:
    """Trim a string and strip one pair of enclosing double quotes."""
    quoted_pattern = literal(r'(?s)^"(.*)"\z')
    return f"regexp_replace({trim_whitespace(text)}, {quoted_pattern}, '$1')"


def as_integer(text: str) -> str:
    """Parse a signed 32-bit integer; null if malformed or out of range."""
    well_formed = matches(text, _PADDING + _INTEGER + _PADDING)
    return f"if({well_formed}, try_cast({text} AS INT), NULL)"


def as_double(text: str) -> str:
    """Parse a decimal number as a double; null if malformed or not finite."""
    return _as_finite(text, "DOUBLE")


def as_float(text: str) -> str:
    """Parse a decimal number as a float; null if malformed or not finite."""
    return _as_finite(text, "FLOAT")


def _as_finite(text: str, sql_type: str) -> str:
    # A plain cast would also accept "nan", "inf", "1d" and hexadecimal numbers.
    well_formed = matches(text, _PADDING + _DECIMAL + _PADDING)
    value = f"try_cast({text} AS {sql_type})"
    return f"if({well_formed} AND abs({value}) < {sql_type}('Infinity'), {value}, NULL)"


def percent_decoded(text: str) -> str:
    """Decode ``%XX`` escapes as UTF-8, preserving plus signs and bare percent signs."""
    sanitised = f"regexp_replace({text}, '%(?![0-9A-Fa-f]{{2}})', '%25')"
    return f"if(contains({text}, '%'), url_decode(replace({sanitised}, '+', '%2B')), {text})"


def digest(text: str) -> str:
    """Compute the 32-byte SHA-256 digest of a string, used to avoid shuffling long lines."""
    return f"unhex(sha2({text}, 256))"


def decode_percent_escapes(text: str, characters: str) -> str:
    """Decode upper- or lower-case ``%XX`` escapes for the given ASCII characters only."""
    for character in characters:
        escape = f"%{ord(character):02X}"
        for case_variant in sorted({escape, escape.lower()}):
            text = f"replace({text}, '{case_variant}', {literal(character)})"
    return text
