"""Synthetic labelled findings to bootstrap the classifier until reviewed findings are available.

Each finding combines a value type with a context template. All values are derived from hashes of
the row id; none is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.secret_scan.candidates import CONTEXT_CHARS
from revtide.llm.secret_scan.features import DICTIONARY, PLACEHOLDERS

# Templates for the surrounding text; {} marks the position of the value.
CONTEXT_TEMPLATES = {
    "credential": (
        'token = "{}"',
        "api_key: {}",
        "PASSWORD={}\n",
        '"client_secret": "{}",',
        "pwd='{}';",
        "export SERVICE_ACCESS_KEY={}\n",
        "Authorization: Bearer {}\n",
        "db://admin:{}@localhost",
        "--auth-token {} ",
        "the password is {}.",
    ),
    "harmless": (
        "commit {}\n",
        'sha256 = "{}"',
        "checksum: {}",
        '"request_id": "{}",',
        "ETag: {}\n",
        "public_key = {}\n",
        "build {} ",
        "md5={} ",
        "uuid {} ",
    ),
    "neutral": (
        " {} ",
        ". {}, ",
        "\n{}\n",
        "({})",
        'name = "{}"',
        "see {}.html",
        "call {}()",
        "title: {}\n",
        "the key is described in {} ",
        "a token expires and {} ",
    ),
}
PATHS = ("", "", "", "README.md", "src/app.py", "web/page.html", "config/app.yaml")
PATHS_OF_SECRETS = (".env", "settings.ini")
PATHS_OF_LOOKALIKES = ("yarn.lock", "CHANGELOG")

ALWAYS_SECRET = ("cloud_key", "prefixed_token", "web_token", "private_key")
SECRET_IF_NAMED = ("hex", "upper_hex", "base64", "alphanumeric", "uuid", "password")
NEVER_SECRET = (
    "identifier",
    "constant",
    "file",
    "placeholder",
    "reference",
    "number",
    "long_word",
)

_SYLLABLES = (
    "an be ch der en er ge ing keit la ment on que re sch st th tion ung ver".split()
)


def generate_synthetic_findings(spark: SparkSession, rows: int = 6_000) -> DataFrame:
    """Generate deterministic (value, before, after, path, is_secret) training rows."""
    kind = F.col("kind")
    context_type = F.col("setting")
    is_secret = kind.isin(*ALWAYS_SECRET) | kind.isin(*SECRET_IF_NAMED) & (
        context_type == "credential"
    )
    path = F.when(
        is_secret, _random_choice(PATHS + PATHS_OF_SECRETS, "path")
    ).otherwise(_random_choice(PATHS + PATHS_OF_LOOKALIKES, "path"))
    templates = {
        name: _random_choice(options, "context")
        for name, options in CONTEXT_TEMPLATES.items()
    }
    context_parts = F.split(_select_by_name(context_type, templates), r"\{\}")
    return (
        spark.range(0, rows, 1, 1)
        .withColumn(
            "kind",
            _random_choice(ALWAYS_SECRET + 2 * SECRET_IF_NAMED + NEVER_SECRET, "kind"),
        )
        .withColumn("setting", _random_choice(list(CONTEXT_TEMPLATES), "setting"))
        .withColumn("digest", F.sha2(F.col("id").cast("string"), 512))
        .withColumn("words", _random_choices(DICTIONARY, _random_int(3, 5, "words")))
        .select(
            _select_by_name(
                kind, _generate_values(F.col("digest"), F.col("words"))
            ).alias("value"),
            F.right(context_parts[0], F.lit(CONTEXT_CHARS)).alias("before"),
            context_parts[1].alias("after"),
            path.alias("path"),
            is_secret.alias("is_secret"),
        )
    )


def _generate_values(digest: Column, words: Column) -> dict[str, Column]:
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), r"\s", "")
    alnum = F.regexp_replace(base64, "[^A-Za-z0-9]", "")
    length = _random_int(16, 64, "length")
    prefix = _random_choice(
        ("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza"), "prefix"
    )
    pem_fmt = "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"
    placeholder_fmt = _random_choice(
        ("%s_%s_here", "<%s-%s>", "%s", "[%s]", "%s-%s"), "placeholder"
    )
    reference_fmt = _random_choice(
        ("${%s_%s}", "%s.%s", "%s.get_%s(", "$%s_%s", "{{%s.%s}}"), "reference"
    )
    passwords = (
        F.left(alnum, _random_int(8, 15, "length")),
        F.format_string(
            "%s%d%s",
            F.initcap(words[0]),
            _random_int(10, 9999, "digits"),
            _random_choice("!#*1", "sign"),
        ),
        F.concat(
            F.left(alnum, _random_int(5, 12, "length")),
            _random_choice("!#&@", "sign"),
            F.right(digest, F.lit(3)),
        ),
    )
    long_word = F.array_join(
        _random_choices(_SYLLABLES, _random_int(6, 10, "syllables")), ""
    )
    placeholder = F.printf(
        placeholder_fmt, _random_choice(PLACEHOLDERS, "word"), words[0]
    )
    return {
        "cloud_key": F.concat(F.lit("AKIA"), F.upper(F.left(alnum, F.lit(16)))),
        "prefixed_token": F.concat(prefix, F.left(alnum, length)),
        "web_token": F.format_string(
            "eyJ%.24s.eyJ%s.%.43s", F.reverse(alnum), alnum, alnum
        ),
        "private_key": F.format_string(
            pem_fmt, F.repeat(base64, _random_int(1, 12, "lines"))
        ),
        "hex": F.left(digest, length),
        "upper_hex": F.upper(F.left(digest, length)),
        "base64": F.right(base64, length),
        "alphanumeric": F.left(alnum, length),
        "uuid": F.regexp_replace(
            digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "password": F.elt(_random_int(1, 3, "style"), *passwords),
        "identifier": F.replace(F.initcap(F.array_join(words, " ")), F.lit(" ")),
        "constant": _randomize_case(F.array_join(words, "_")),
        "file": F.format_string(
            "%s/%d", F.array_join(words, "/"), _random_int(1, 2030, "number")
        ),
        "placeholder": _randomize_case(placeholder),
        "reference": _randomize_case(F.printf(reference_fmt, words[0], words[1])),
        "number": F.left(
            F.regexp_replace(digest, "[a-f]", ""), _random_int(16, 24, "length")
        ),
        "long_word": _randomize_case(long_word),
    }


def _random_int(low: int, high: int, salt: str) -> Column:
    return (low + F.pmod(F.xxhash64("id", F.lit(salt)), high - low + 1)).cast("int")


def _random_choice(options: Sequence[str], salt: str) -> Column:
    return F.element_at(_string_array(options), _random_int(1, len(options), salt))


def _random_choices(options: Sequence[str], count: Column) -> Column:
    def choose_option(index: Column) -> Column:
        return F.get(_string_array(options), F.pmod(F.hash("id", index), len(options)))

    return F.transform(F.sequence(F.lit(1), count), choose_option)


def _string_array(options: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(options)), "\t")


def _randomize_case(value: Column) -> Column:
    return F.elt(_random_int(1, 3, "case"), value, F.upper(value), F.initcap(value))


def _select_by_name(name: Column, options: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(name == key, option) for key, option in options.items()))
