"""Text expressions built from native Spark functions (no Python UDFs).

All regular expressions are Java patterns evaluated inside whole-stage codegen.
White space follows Python's ``str.strip`` / ``str.isspace`` definition so the
keys agree with what a pandas-based pipeline produces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger import vocab

# Characters Python treats as white space (str.isspace).
WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_WS_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# Characters Python's regex engine treats as word characters (\w).
WORD = r"[\p{L}\p{N}_]"


def _alternation(words) -> str:
    return "(?:" + "|".join(words) + ")"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, like Python's str.strip()."""
    return F.btrim(c, F.lit(_WS_CHARACTERS))


def null_if_missing(c: Column, tokens=vocab.MISSING_TOKENS) -> Column:
    """Null for a missing cell: null, empty or exactly one of the NA tokens."""
    return F.when(~c.isin(*tokens), c)


def state_code(c: Column) -> Column:
    """Trimmed, upper-cased state code; 'NAN' for a missing value."""
    return F.coalesce(F.upper(strip_ws(null_if_missing(c))), F.lit("NAN"))


def normalize_header(c: Column) -> Column:
    """Snake-case header name: lower-case, runs outside [a-z0-9] become '_', trim '_'."""
    snake = F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_")
    return F.regexp_replace(snake, "^_+|_+$", "")


def _name_prefix(c: Column) -> Column:
    """Common start of every name key: strip, lower-case, '&' -> ' and ', mt(.) -> mount."""
    t = F.lower(strip_ws(c))
    t = F.replace(t, F.lit("&"), F.lit(" and "))
    # the letters come first, as most names lack them
    return F.regexp_replace(t, f"mt(?<!{WORD}mt)(?!{WORD})\\.?", "mount")


def name_prefix(c: Column) -> Column:
    """The shared first step of the name keys (see ``name_key_from_prefix``)."""
    return _name_prefix(c)


def name_key(c: Column) -> Column:
    """Strict match key: each run outside [a-z0-9] becomes one space, trimmed."""
    return name_key_from_prefix(_name_prefix(c))


def name_key_from_prefix(prefix: Column) -> Column:
    return F.trim(F.regexp_replace(prefix, "[^a-z0-9]+", " "))


def _canonical_tokens(c: Column) -> Column:
    return canonical_tokens_from_prefix(_name_prefix(c))


def canonical_tokens_from_prefix(t: Column) -> Column:
    """Canonical name tokens of a name prefix; computed once and shared by the canonical and core keys."""
    # Cut a trailing " - <fuel>..." suffix (no word boundary after the fuel word).
    cut = F.regexp_replace(t, f"{WS}+-{WS}+{_alternation(vocab.SUFFIX_FUEL_WORDS)}[^\\n]*$", "")
    # Cut a final " - <state code>".
    cut = F.regexp_replace(cut, f"{WS}+-{WS}+{_alternation(vocab.STATE_NAME_TOKENS)}$", "")
    t = F.when(t.contains("-"), cut).otherwise(t)
    # Blank whole legal words; their first letters are looked for before anything else.
    initials = "".join(sorted({word[0] for word in vocab.LEGAL_NAME_TOKENS}))
    t = F.regexp_replace(t, f"(?=[{initials}])(?<!{WORD}){_alternation(vocab.LEGAL_NAME_TOKENS)}(?!{WORD})", " ")
    tokens = F.split(F.regexp_replace(t, "[^a-z0-9]+", " "), " ")
    states = list(vocab.STATE_NAME_TOKENS)
    return F.filter(tokens, lambda x: (x != "") & ~x.isin(*states))


def name_canonical(c: Column) -> Column:
    """Key without fuel or state suffixes, legal words and state-code tokens."""
    return canonical_from_tokens(_canonical_tokens(c))


def name_core(c: Column) -> Column:
    """Canonical key without legal and generic facility words; may be empty."""
    return core_from_tokens(_canonical_tokens(c))


def canonical_from_tokens(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def core_from_tokens(tokens: Column) -> Column:
    drop = list(vocab.LEGAL_NAME_TOKENS) + list(vocab.GENERIC_FACILITY_TOKENS)
    return F.array_join(F.filter(tokens, lambda x: ~x.isin(*drop)), " ")


def fuel_family(c: Column, rules=vocab.FUEL_FAMILY_RULES) -> Column:
    """Fuel family by ordered substring rules on the lower-cased, trimmed text."""
    t = F.lower(strip_ws(c))
    expr = F.when(t.isNull() | (t == "") | (t == "nan"), F.lit("unknown"))
    for family, words in rules:
        cond = None
        for w in words:
            hit = t.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("other"))


def scrub_place_name(c: Column, noise=vocab.PLACE_NAME_NOISE) -> Column:
    """Lower-case, delete each noise substring in order, strip surrounding white space."""
    t = F.lower(c)
    for word in noise:
        t = F.replace(t, F.lit(word), F.lit(""))
    return strip_ws(t)
