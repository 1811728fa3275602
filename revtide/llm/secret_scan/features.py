"""Feature extraction for the secret classifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from revtide.llm.secret_scan.candidates import CREDENTIAL_NAMES

# Words common in identifiers, file names and prose.
DICTIONARY = """
    access account admin api application array auth base buffer build cache callback change class
    client code common component config connection content context control create current data
    default delete document element environment error event factory field file format function get
    group handler header home image import index input instance interface internal item key length
    library list load local main manager message method model module name network number object
    option output package page password path private process product project property provider
    public read request resource response result secret server service session set settings source
    static storage stream string system table template text time token type update user util value
    version view window with work write
""".split()
# Common placeholders for real credentials.
PLACEHOLDERS = """
    changeme dummy example here insert none null placeholder redacted sample xxxx your
""".split()
# Keywords that precede random-looking strings that are not secrets.
NON_SECRET_NAMES = """
    build checksum commit digest etag hash id integrity md5 revision sha1 sha256 uuid
""".split()
# Credential prefixes used by well-known public services.
KNOWN_PREFIXES = r"A[KS]IA[A-Z0-9]{16}|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[sr]k[_-]|AIza|eyJ|-----BEGIN"
CONFIG_PATHS = (
    r"\.env|\.ini|\.properties|\.pem|\.ya?ml|config|credential|secret|settings"
)
GENERATED_PATHS = r"lock|\.sum|\.svg|\.min\.|\.map|changelog|vendor/"


def features(candidate: Column, path: Column) -> list[Column]:
    """Return numeric features for a (value, before, after) candidate in the file at ``path``."""
    value, before, after = (
        F.coalesce(candidate[field], F.lit(""))
        for field in ("value", "before", "after")
    )
    feature_cols = [
        F.length(value),
        *_char_transition_features(value),
        *_dictionary_coverage(value),
        *_path(F.coalesce(path, F.lit(""))),
        *_context_features(before, after),
    ]
    return [feature.cast("double") for feature in feature_cols]


def _char_transition_features(value: Column) -> list[Column]:
    """Return character transition and class ratios, plus known-prefix and code-syntax flags.

    Random strings switch between character classes far more often than words do.
    """
    transitions = (
        "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
        "[a-z](?=[A-Z])",
        r"(.)(?=\1)",
    )
    classes = ("[0-9]", "[A-Z]", "[0-9A-Fa-f]", "[AEIOUaeiou]", "[^A-Za-z0-9]")
    ratios = [
        _normalize_by_length(F.regexp_count(value, F.lit(p)), value)
        for p in transitions + classes
    ]
    return [
        *ratios,
        value.rlike(f"^(?:{KNOWN_PREFIXES})"),
        value.rlike(r"^[$<{\[%]|\w[(\[]"),
    ]


def _dictionary_coverage(value: Column) -> list[Column]:
    unmatched = (
        F.regexp_replace(value, _build_alternation_regex(words), "")
        for words in (DICTIONARY, PLACEHOLDERS)
    )
    return [
        1 - _normalize_by_length(F.length(remainder), value) for remainder in unmatched
    ]


def _path(path: Column) -> list[Column]:
    return [path.rlike(f"(?i){pattern}") for pattern in (CONFIG_PATHS, GENERATED_PATHS)]


def _context_features(before: Column, after: Column) -> list[Column]:
    credential = f"(?i:{CREDENTIAL_NAMES}|bearer|basic)"
    non_secret = _build_alternation_regex(NON_SECRET_NAMES)
    separator = r"(?: is)?[^\p{L}\p{N}]*\z"
    return [
        before.rlike(rf"{credential}{separator}|://[^\s/]+:\z"),
        before.rlike(
            rf"(?<![A-Za-z]){non_secret}{separator}|(?i:public.?key){separator}"
        ),
        before.rlike(credential),
        before.rlike(r"[:=][^\p{L}\p{N}]*\z"),
        after.rlike(r"^(?:\.[a-z]{2,4}\b|\()"),
    ]


def _normalize_by_length(count: Column, value: Column) -> Column:
    return count / F.greatest(F.length(value), F.lit(1))


def _build_alternation_regex(words: list[str]) -> str:
    return f"(?i:{'|'.join(sorted(words, key=len, reverse=True))})"
