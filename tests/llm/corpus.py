"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
import re

from keepsight.core.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "th er on an in ed nd ha at ou ing ble sh wh".split(),
    "south": "ción ado as os que ñ ll rr ez ue ta ja mi do".split(),
    "east": "sch ung keit ein ch ie pf tz ü ö ber ver ach zu".split(),
    "west": "ky vä lö xo yy jä kku ppi uu mö vyö ää".split(),
}

# Names that collide, ignoring case, with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key rows copies _key _copies _record _findings _salt _range score SIZE group label fingerprint root digest "
    "n_words n_tokens rejected contaminated kept segments lines shard document a.b"
).split()


def prose(seed, words=120, language="north"):
    """Generate deterministic synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(f"{language} {seed}")
    parts = []
    for index in range(words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        parts.append(
            word + (".\n" if index % 30 == 29 else ". " if index % 10 == 9 else " ")
        )
    return "".join(parts).strip()


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (1001, None, "north", "web"),
    (1002, "", "north", "web"),
    (1003, " \t\r\n\x0b\x0c ", None, None),
    (1004, "12 345 !?", "north", "books"),
    (1005, "Two Words", None, "books"),
    (
        1006,
        "É́cole    ΟΔΟΣ İ \U0001f680　 \n中文\x00 <|endoftext|>  it's \\ \x1c x\r\n",
        "south",
        None,
    ),
    (1007, prose("very long", 70_000), "north", "web"),
    (1008, "z" * 30_000, None, "web"),
    (1009, prose("repeated"), "north", "web"),
    (1009, prose("repeated"), "north", "web"),
    (1010, prose("one id"), "north", "web"),
    (1010, prose("two texts"), "north", "books"),
    (-5, prose("tied"), "north", ""),
    (2**62, prose("tied"), "north", ""),
    (None, prose("unnamed"), "north", "web"),
    (None, prose("unnamed too"), None, None),
    (None, None, None, None),
]


def documents(spark, rows):
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def make_document_rows(texts, lang="north", source="web"):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def canonicalize_rows(rows):
    """Return rows as sorted tuples for order-independent comparison, preserving nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)
