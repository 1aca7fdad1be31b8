"""Replace personal data by surrogates that keep its type, format, script and gender.

E-mail addresses, phone, card and social security numbers, IP addresses and names after a title are
replaced, and so is every other mention of such a name in the same document.  A surrogate is the value enciphered under a secret key, character by character within its
class: digits stay digits, vowels stay vowels of the same script and case, signs stay.  The cipher is
a Feistel network, hence a one-to-one mapping of values of one format: different persons stay
different, and the same value gets the same surrogate in every document, without a table of values.
Between the network and its inverse every character moves, so that no value is its own surrogate.
Titles and the last letter of each name, which tell the gender, are kept.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from curatorium.llm.columns import bound
from curatorium.llm.tables import free_name, read_table

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra", "Г-н", "Г-жа", "Κύριος", "Κυρία",
          "Dr", "Dra", "Doctor", "Prof", "Professor", "Mx", "Mlle")
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_NAME = r"\p{Lu}(?:\p{L}+|['’]\p{Lu}\p{L}+)(?:['’-]\p{Lu}\p{L}+)*"  # also O'Brien and Smith-Jones, without a genitive's end
# By kind; a value belongs to the first pattern that matches at its place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]*[A-Za-z0-9])+",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.[0-9])",
    "ipv6": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[0-9A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?"
            r"::[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})(?![\w:])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w)"
             r"|(?<![\w+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?!\w)|(?<![\w.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![\w-])",
    "ssn": r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
    "name": rf"(?<!\w)(?:{_TITLE} )++{_NAME}(?: {_NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# Characters that may stand for each other.
CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "äöüáéíóúàèìòùâêîôû", "ÄÖÜÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "åæøãõëïőűůěęąā", "ÅÆØÃÕËÏŐŰŮĚĘĄĀ", "çñšžčćłńśźżřďťňđğş", "ÇÑŠŽČĆŁŃŚŹŻŘĎŤŇĐĞŞ",
)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)


HEXADECIMAL = ("0123456789", "abcdef", "ABCDEF")


def _shifted(text: Column, digest: Column, how: str = "on", classes: tuple[str, ...] = CLASSES) -> Column:
    """Move each character within its class by the steps that a digest gives: "on", "back", or "away", by one step at least."""

    def move(c: Column, k: Column) -> Column:
        step = F.conv(F.substr(digest, 2 * (k % 32) + 1, F.lit(2)), 16, 10).cast("int")
        letters = F.when(c == "", F.lit(None))
        for x in classes:
            letters = letters.when(F.instr(F.lit(x), c) > 0, F.lit(x))

        def moved(x: Column) -> Column:
            n = F.length(x)
            by = {"on": step, "back": n - step % n, "away": step % (n - 1) + 1}[how]
            return F.coalesce(F.substr(x, (F.instr(x, c) - 1 + by) % n + 1, F.lit(1)), c)

        return bound(letters, moved)

    return F.array_join(F.transform(F.split(text, ""), move), "")


def _halves(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def enciphered(value: Column, key: str, classes: tuple[str, ...] = CLASSES) -> Column:
    """A one-to-one mapping of strings that keeps the class of every character, and no string with a character of `classes`."""
    half = (F.length(value) / 2).cast("int")
    digest = lambda r, x: _digest(key, r.cast("string"), x)
    # Each round moves one half by a digest of the other.
    there = F.aggregate(F.sequence(F.lit(1), F.lit(2)), _halves(F.substr(value, F.lit(1), half), F.substr(value, half + 1, F.length(value))),
                        lambda s, r: bound(digest(r, s["b"]), lambda d: _halves(s["b"], _shifted(s["a"], d, classes=classes))))
    away = bound(there, lambda s: _halves(*(_shifted(s[x], _digest(key, F.lit(x)), "away", classes) for x in "ab")))
    back = F.aggregate(F.sequence(F.lit(2), F.lit(1), F.lit(-1)), away,
                       lambda s, r: bound(digest(r, s["a"]), lambda d: _halves(_shifted(s["b"], d, "back", classes), s["a"])))
    return bound(back, lambda s: F.concat(s["a"], s["b"]))


def _ip_surrogate(value: Column, key: str) -> Column:
    """The same over an address's two halves of 16 bits, so that every octet stays valid."""
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    start = bound(octets, lambda o: _halves(F.get(o, F.lit(0)) * 256 + F.get(o, F.lit(1)), F.get(o, F.lit(2)) * 256 + F.get(o, F.lit(3))))
    number = lambda *parts: F.conv(F.substr(_digest(key, *parts), F.lit(1), F.lit(4)), 16, 10).cast("int")
    step = lambda r, x: number(r.cast("string"), x.cast("string"))
    there = F.aggregate(F.sequence(F.lit(1), F.lit(2)), start, lambda s, r: _halves(s["b"], (s["a"] + step(r, s["b"])) % 65536))
    away = bound(there, lambda s: _halves(*((s[x] + number(F.lit(x)) % 65535 + 1) % 65536 for x in "ab")))
    back = F.aggregate(F.sequence(F.lit(2), F.lit(1), F.lit(-1)), away, lambda s, r: _halves((s["b"] + 65536 - step(r, s["a"])) % 65536, s["a"]))
    part = lambda x: [F.shiftright(x, 8).cast("string"), (x % 256).cast("string")]
    return bound(back, lambda s: F.concat_ws(".", *part(s["a"]), *part(s["b"])))


def _check_sum(digits: Column) -> Column:
    """The sum that a card number's check digit brings to a multiple of ten, over the digits before it."""
    values = F.transform(F.reverse(F.filter(F.split(digits, ""), lambda c: c.rlike("[0-9]"))), lambda c, k: c.cast("int") * F.when(k % 2 == 0, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x % 10 + F.floor(x / 10).cast("int"))


def _card_surrogate(value: Column, key: str) -> Column:
    """All digits but the last are enciphered; the last is a right check digit where it was one before."""
    before = F.substr(value, F.lit(1), F.length(value) - 1)
    return bound(enciphered(before, key), lambda new: F.concat(
        new, ((F.right(value, F.lit(1)).cast("int") + _check_sum(before) - _check_sum(new) + 1000) % 10).cast("string")))


def kind_of(value: Column) -> Column:
    """Which kind a value found by `ANY` is."""
    kind = F
    for name, pattern in PATTERNS.items():
        kind = kind.when(value.rlike(f"^(?:{pattern})$"), F.lit(name))
    return kind


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of one value found by `ANY`, or of a name without its title."""
    names = F.transform(F.split(value, " "), lambda w: F.when(w.rlike(f"^{_TITLE}$"), w).otherwise(
        F.concat(enciphered(F.substr(w, F.lit(1), F.length(w) - 1), key), F.right(w, F.lit(1)))))
    after = lambda pattern: F.regexp_extract(value, pattern, 0)
    kept = lambda prefix: F.concat(prefix, enciphered(F.substr(value, F.length(prefix) + 1, F.length(value)), key))
    domain = after(r"\.[A-Za-z0-9-]+$")
    return bound(kind_of(value), lambda kind: F
                 .when(kind == "email", F.concat(enciphered(F.substr(value, F.lit(1), F.length(value) - F.length(domain)), key), domain))
                 .when(kind == "ip", _ip_surrogate(value, key))
                 .when(kind == "ipv6", enciphered(value, key, HEXADECIMAL))
                 .when(kind == "card", _card_surrogate(value, key))
                 .when((kind == "name") | value.rlike(rf"^{_NAME}$"), F.array_join(names, " "))
                 .otherwise(kept(after(r"^(?:\+[0-9]{1,3}(?=[ .(-]))?"))))


def _with_mentions(found: Column) -> Column:
    """`ANY`, and the words of all names among the values found, wherever they stand alone."""
    words = F.array_distinct(F.flatten(F.transform(F.filter(found, lambda v: v.rlike(f"^{_TITLE} ")), lambda v: F.split(v, " "))))
    names = F.filter(words, lambda w: ~w.rlike(f"^{_TITLE}$"))
    return F.when(F.size(names) > 0, F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\p{{N}}_])(?:"), F.array_join(F.sort_array(names, asc=False), "|"), F.lit(r")(?![\p{L}\p{N}_])")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with surrogates in `text`, and `n_replaced`; other columns stay.

    Null texts stay null, with 0 replaced; repeated rows get equal surrogates.  Where `docs` has a column
    `n_replaced` of its own, the count is called `n_replaced_`.  Whoever has the key can restore the data.
    """
    found, pattern = free_name(docs, "_found"), free_name(docs, "_pattern")
    rows = docs.withColumn(found, F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).withColumn(pattern, _with_mentions(F.col(found)))
    rows = rows.withColumn(found, F.when(F.col(pattern).isNull(), F.col(found)).otherwise(F.regexp_extract_all("text", F.col(pattern), F.lit(0))))
    new = F.concat(F.transform(found, lambda v: surrogate(v, key)), F.array(F.lit("")))
    parts = F.split("text", F.coalesce(pattern, F.lit(ANY)), -1)
    text = F.array_join(F.zip_with(parts, new, lambda a, b: F.concat(a, b)), "")
    return rows.withColumns({
        "text": F.when(F.size(found) > 0, text).otherwise(F.col("text")),
        free_name(docs, "n_replaced"): F.greatest(F.size(found), F.lit(0)).cast("bigint")}).drop(found, pattern)


def collisions(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one value of `docs`, or for their own; there should be none.

    Values are reduced to distinct ones before they are compared.
    """
    values = docs.select(F.explode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("value")).distinct()
    new = values.withColumn("surrogate", surrogate(F.col("value"), key))
    return new.groupBy("surrogate").agg(F.count(F.lit(1)).alias("n_values"), F.max(F.col("value") == F.col("surrogate")).alias("unchanged")).where("n_values > 1 or unchanged")


def run_replace_personal_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Surrogates for a whole corpus, under a fresh key that nobody keeps unless one is given."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), key or token_hex(32))
