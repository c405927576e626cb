"""Language-list standardisation and the nineteen three-valued language flags."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Language:
    suffix: str
    label: str
    aliases: tuple[str, ...]
    vetoes: tuple[str, ...] = ()


# The nineteen tracked languages, in published column order:
# flag suffix, label, tokens that count as the language, tokens that veto it.
LANGUAGES: tuple[Language, ...] = (
    Language("js", "JavaScript", ("javascript", "js", "node.js", "nodejs", "es6", "ecmascript")),
    Language("html_css", "HTML/CSS", ("html", "css", "html5", "css3", "sass", "scss", "less")),
    Language("python", "Python", ("python", "python2", "python3")),
    Language("sql", "SQL", ("sql", "mysql", "postgresql", "sqlite", "mariadb", "tsql", "plsql")),
    Language("typescript", "TypeScript", ("typescript", "ts")),
    Language("java", "Java", ("java",), ("javascript",)),
    Language("bash_shell", "Bash/Shell", ("bash", "shell", "sh", "zsh", "powershell", "ps1")),
    Language("csharp", "C#", ("c#", "cs", "csharp", ".net")),
    Language("cpp", "C++", ("c++", "cpp", "clang")),
    Language("php", "PHP", ("php",)),
    Language("go", "Go", ("go", "golang")),
    Language("rust", "Rust", ("rust",)),
    Language("kotlin", "Kotlin", ("kotlin",)),
    Language("ruby", "Ruby", ("ruby",)),
    Language("swift", "Swift", ("swift",)),
    Language("r", "R", ("r",), ("react", "redux")),
    Language("dart", "Dart", ("dart",)),
    Language("scala", "Scala", ("scala",)),
    Language("elixir", "Elixir", ("elixir",)),
)

USED_PREFIX = "prog_language_used_"
WANTED_PREFIX = "prog_language_interested_"


def language(suffix: str) -> Language:
    """Look up a tracked language by flag suffix; unknown names raise ``ValueError``."""
    for lang in LANGUAGES:
        if lang.suffix == suffix or lang.label == suffix:
            return lang
    raise ValueError(f"unknown language: {suffix!r}")


def standardize_list(c: Column) -> Column:
    """Standardise a language-list answer.

    Strip outer white space (no-break and other Unicode spaces too), lower-case, turn ``,`` and ``/`` into ``;``,
    collapse runs of ``;``, then collapse runs of white space into one
    space.  Spaces next to ``;`` are kept, so ``'Python, SQL'`` becomes
    ``'python; sql'``.  NULL stays NULL and ``''`` stays ``''``.
    """
    s = F.regexp_replace(c, r"(?U)\s(?:\s+|(?<! ))", " ")  # runs, and single characters other than a space
    return F.regexp_replace(F.lower(F.trim(s)), r"[,/;](?:[,/;]+|(?<!;))", ";")


def list_tokens(std: Column, corrected: bool = False) -> Column:
    """Tokens of a standardised list: split on ``;`` with no trimming.

    With ``corrected`` the spaces around each ``;`` are dropped, so every
    item of a ``', '``-joined list can match, not only the first.
    """
    if corrected:
        return F.split(std, r" ?; ?")
    return F.split(std, ";")


def _bit(lang: Language) -> int:
    return 1 << LANGUAGES.index(lang)


def alias_bits() -> dict[str, int]:
    """Each alias token and the bits of the languages it names."""
    out: dict[str, int] = {}
    for lang in LANGUAGES:
        for alias in lang.aliases:
            out[alias] = out.get(alias, 0) | _bit(lang)
    return out


def veto_bits() -> dict[str, int]:
    """Each veto token and the bits of the languages it vetoes."""
    out: dict[str, int] = {}
    for lang in LANGUAGES:
        for veto in lang.vetoes:
            out[veto] = out.get(veto, 0) | _bit(lang)
    return out


def token_mask(tokens: Column, bits: dict[str, int], finish: Callable[[Column], Column] | None = None) -> Column:
    """OR of the bits of every token found in ``bits``, then ``finish``: one pass over the tokens per row.

    Tokens are looked up only if they are known, as a map is searched from its start.
    """
    keys, values = list(bits), list(bits.values())
    lookup = F.map_from_arrays(F.lit(keys), F.lit(values).cast("array<bigint>"))

    def add(acc: Column, token: Column) -> Column:
        return F.when(token.isin(keys), acc.bitwiseOR(F.try_element_at(lookup, token))).otherwise(acc)

    return F.aggregate(tokens, F.lit(0).cast("bigint"), add, finish)


def language_flag(std: Column, hits: Column, vetoes: Column, lang: Language | str,
                  corrected: bool = False) -> Column:
    """Three-valued flag: 0 for a NULL or empty list, 1 for a matching token, else NULL.

    ``hits`` and ``vetoes`` are the :func:`token_mask` of the list's tokens
    over :func:`alias_bits` and :func:`veto_bits`; they are computed once per
    list and shared by all nineteen flags.  A veto token (``javascript`` for
    Java, ``react``/``redux`` for R) turns a match into NULL.

    With ``corrected`` no token vetoes another and a list without the
    language gives 0 instead of NULL.
    """
    if isinstance(lang, str):
        lang = language(lang)
    bit = F.lit(_bit(lang)).cast("bigint")
    hit = hits.bitwiseAND(bit) != 0
    if not corrected:
        hit = hit & (vetoes.bitwiseAND(bit) == 0)
    miss = F.lit(0 if corrected else None).cast("bigint")
    return (
        F.when(std.isNull() | (std == F.lit("")), F.lit(0).cast("bigint"))
        .when(hit, F.lit(1).cast("bigint"))
        .otherwise(miss)
    )


def list_masks(std: Column, corrected: bool = False) -> tuple[Column, Column]:
    """Alias-hit and veto masks of a standardised list."""
    tokens = list_tokens(std, corrected)
    return token_mask(tokens, alias_bits()), token_mask(tokens, veto_bits())


NO_LIST = -1
VETO_SHIFT = 32  # vetoes stand above the languages while a list is scanned


def language_mask(std: Column, corrected: bool = False) -> Column:
    """The bits of the languages a standardised list names, without vetoed ones; ``NO_LIST`` if it is NULL or empty."""
    bits, finish = alias_bits(), None
    if not corrected:
        for token, vetoed in veto_bits().items():
            bits[token] = bits.get(token, 0) | vetoed << VETO_SHIFT
        named = F.lit((1 << VETO_SHIFT) - 1).cast("bigint")

        def finish(found: Column) -> Column:
            return found.bitwiseAND(F.bitwise_not(F.shiftright(found, VETO_SHIFT))).bitwiseAND(named)

    return (F.when(std.isNull() | (std == F.lit("")), F.lit(NO_LIST).cast("bigint"))
            .otherwise(token_mask(list_tokens(std, corrected), bits, finish)))


def mask_flags(mask: str, prefix: str, corrected: bool = False) -> list[Column]:
    """The nineteen flag columns over a :func:`language_mask`, given as SQL text (a column's name, best of all).

    Same rule as :func:`language_flag`, written as short SQL expressions: building
    a column costs one parser call, and the code generated for all flags of a
    response stays small enough for the JVM to compile.
    """
    miss = "0L" if corrected else "CAST(NULL AS BIGINT)"
    return [
        F.expr(f"CASE WHEN {mask} = {NO_LIST}L THEN 0L WHEN ({mask} & {_bit(lang)}L) != 0 THEN 1L ELSE {miss} END")
        .alias(prefix + lang.suffix)
        for lang in LANGUAGES
    ]


def flag_columns(std_col: str, hits_col: str, vetoes_col: str, prefix: str, corrected: bool = False) -> list[Column]:
    """The nineteen flag columns over already-computed list, hit and veto columns."""
    named = f"`{hits_col}`" if corrected else f"(`{hits_col}` & ~`{vetoes_col}`)"
    mask = f"(CASE WHEN `{std_col}` IS NULL OR `{std_col}` = '' THEN {NO_LIST}L ELSE {named} END)"
    return mask_flags(mask, prefix, corrected)


def used_flag_names() -> list[str]:
    return [USED_PREFIX + lang.suffix for lang in LANGUAGES]


def wanted_flag_names() -> list[str]:
    return [WANTED_PREFIX + lang.suffix for lang in LANGUAGES]
