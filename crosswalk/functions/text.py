"""String expressions: payload cleaning, alias patterns, fingerprints and e-mail addresses."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosswalk.schemas import ATTRS

# Java regex fragments; (?U) makes \s match every Unicode white-space character.
_OUTER_WS = r"(?U)^\s+|\s+$"
_PROFILE_FENCES = r"(?U)```json\s*|\s*```"
_WS_RUN = r"(?U)\s+"


def strip_outer(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only strips spaces)."""
    return F.regexp_replace(text, _OUTER_WS, "")


def clean_profile_text(raw: Column) -> Column:
    """Profile rule: strip, drop fences with the white space next to them, collapse white-space runs."""
    stripped = strip_outer(raw)
    unfenced = F.regexp_replace(stripped, _PROFILE_FENCES, "")
    return F.regexp_replace(unfenced, _WS_RUN, " ")


def clean_post_text(raw: Column) -> Column:
    """Post rule: strip, delete every ```json then every ```, strip again; inner white space stays."""
    stripped = strip_outer(raw)
    unfenced = F.replace(F.replace(stripped, F.lit("```json"), F.lit("")), F.lit("```"), F.lit(""))
    return strip_outer(unfenced)


def alias_matches(alias: Column, pattern: str) -> Column:
    """Lower-cased alias LIKE pattern ('%' any run, '_' one character, no escape character).

    The pattern is used as given, so an upper-case letter in it matches nothing.
    """
    return F.like(F.lower(alias), F.lit(pattern), F.lit(_unused_escape(pattern)))


def _unused_escape(pattern: str) -> str:
    """An escape character absent from the pattern, so every character matches as itself."""
    for code in range(1, 0x110000):
        ch = chr(code)
        if ch not in pattern and ch not in "%_":
            return ch
    raise ValueError("no free escape character")


def fingerprint(*cols: Column) -> Column:
    """Hex MD5 of the attributes concatenated with no separator, NULL read as ''."""
    return F.md5(F.concat(*[F.coalesce(c, F.lit("")) for c in cols]))


def master_id(df_cols=ATTRS) -> Column:
    """The master id of a record: :func:`fingerprint` over alias, bio, email, region, city."""
    return fingerprint(*[F.col(c) for c in df_cols])


def fill_template(template: str, **values: Column) -> Column:
    """The template with each ``{name}`` replaced by the column of that name; NULL if any used column is NULL."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name])
    return F.concat(*parts)


def derive_email(figure: Column, platform: Column) -> Column:
    """lower(figure) with every U+0020 replaced by '.', then '@', lower(platform), '.com'."""
    return F.concat(
        F.replace(F.lower(figure), F.lit(" "), F.lit(".")),
        F.lit("@"),
        F.lower(platform),
        F.lit(".com"),
    )


def record_key(platform: Column, *attrs: Column) -> Column:
    """Collision-free key of a profile record: SHA-256 of its JSON, which keeps NULL apart from ''."""
    return F.sha2(F.to_json(F.struct(platform.alias("p"), *[a.alias(f"a{i}") for i, a in enumerate(attrs)])), 256)
