"""Filtering and deduplication operators on small made-up rows, against brute force."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from curatorium.llm import decontamination, near_duplicates, page_text, quality_model, quality_rules, secrets, surrogates, toxicity
from curatorium.llm.fingerprints import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(random, number):
    """Invented words."""
    return " ".join("".join(random.choice(list("abdeiklmnorstu"), random.integers(3, 9))) for _ in range(number))


def table(spark, texts):
    rows = [(k, t, "en", "x", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component string, a int")


def test_near_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = sentence(random, 150)
    texts = [None, "", "one", base, base] + [base.replace(base.split()[k], "new") for k in range(0, 60, 3)] + [sentence(random, 80) for _ in range(40)]
    prints = [simhash(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert found == {k: (f"{prints[k]:016x}", group[k]) for k in range(len(texts))}
    assert near_duplicates.keep_one_of_each(table(spark, texts)).count() == len(set(group))
    assert near_duplicates.near_duplicates(table(spark, texts).limit(0)).count() == 0


def counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows, inside = collections.Counter(zip(words, words[1:], words[2:])), set()
    for k in range(len(words) - 2):
        if windows[tuple(words[k:k + 3])] > 1:
            inside |= {k, k + 1, k + 2}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_match_a_plain_loop(spark):
    texts = [" a b c a b c  ", "\n\na\na\n \n ", "", "a b", "x\ty\x0bz x y z x y z q", None, "a a a a a", "é|é <b>\nq\r\nq\r\n"]
    rows = quality_rules.measures(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == dict(enumerate(map(counts, texts)))


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(k, n) for n in (80, 700, 3000) for k in (0, 1, 3, 20) if k < n * 0.01]
    rows = spark.createDataFrame(cases, "k long, n long").withColumn("p", quality_rules.at_most(F.col("k"), F.col("n"), 0.01)).collect()
    for k, n, p in rows:
        assert p == pytest.approx(sum(comb(n, i) * 0.01 ** i * 0.99 ** (n - i) for i in range(k + 1)), rel=1e-8)


def test_copied_and_reworded_benchmark_passages_are_found(spark):
    random = np.random.default_rng(5)
    items = [f"{sentence(random, 22)}. {sentence(random, 8)}." for _ in range(12)]
    reworded = items[1].split()
    reworded[3:15:4] = ["changed"] * 3
    texts = [f"{sentence(random, 90)} {items[0]} {sentence(random, 70)}", f"{sentence(random, 50)} {' '.join(reworded)}", sentence(random, 200), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x"), (99, None), (98, "")], "item_id long, text string")
    found = decontamination.find_contaminated(table(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1)}
    assert decontamination.find_contaminated(table(spark, texts), benchmark.limit(0)).count() == 0


def test_an_excerpt_of_a_benchmark_text_is_found_without_its_end(spark):
    random = np.random.default_rng(6)
    items = [f"{sentence(random, 70)}. {sentence(random, 8)}." for _ in range(12)]
    excerpt = lambda k, n: f"{sentence(random, 90)} {' '.join(items[k].split()[5:5 + n])} {sentence(random, 70)}"
    texts = [excerpt(0, 42), excerpt(1, 13), excerpt(2, 8), sentence(random, 200)]
    found = decontamination.find_contaminated(table(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1)}


def test_secrets_found_by_pattern_and_by_format(spark):
    random = np.random.default_rng(7)
    # Credentials made up for this test.
    value = lambda: "".join(random.choice(list("0123456789abcdef"), 18)) + "0a"
    texts = [f"é password={value()} end" for _ in range(60)] + [f"use {value()} now", "card 4155456180797176 and plainwordswithoutdigits", None, "secret:token: abcdef"]
    rows = {r.doc_id: r for r in secrets.find_secrets(table(spark, texts)).collect()}
    assert rows[0].spans == "assign:2:31" and rows[0].n_assign == 1
    assert rows[60].spans == "format:4:24" and rows[60].n_assign == 0
    assert [rows[k].spans for k in (61, 62, 63)] == ["", "", ""]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(table(spark, texts)).collect()}
    assert clean[0] == "é [SECRET] end" and clean[60] == "use [SECRET] now" and clean[61] == texts[61] and clean[62] is None


def test_surrogates_keep_format_and_identity(spark):
    # Personal data made up for this test.
    texts = ["Mrs. Jane Smith, jane.s@mail.example.com, +1 (869) 555-7420", "Mrs Smith at 15.110.43.95 or jane.s@mail.example.com", "Version 2.0. 3.14", None, ""]
    new = [r.text for r in surrogates.replace_personal_data(table(spark, texts), "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)))
    assert shape(new[0]) == shape(texts[0]) and new[2:] == texts[2:]
    assert re.search(r"\S+@\S+", new[0])[0].strip(",") == re.search(r"\S+@\S+", new[1])[0] != "jane.s@mail.example.com"
    assert new[0].split()[2].strip(",") == new[1].split()[1] != "Smith"
    assert surrogates.collisions(table(spark, texts), "key").isEmpty()


def test_no_short_name_is_its_own_surrogate(spark):
    # Names made up for this test: every one of a capital consonant, a vowel and "e", and some of two letters.
    names = [f"{a}{b}e" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"] + ["Li", "Wu", "Xu", "Ng", "Ño"]
    docs = table(spark, [f"Mr {n}" for n in names] + [f"10.0.{k}.1" for k in range(50)])
    for key in ("a", "b", "c"):
        assert surrogates.collisions(docs, key).isEmpty()


def test_later_mentions_of_a_name_get_its_surrogate(spark):
    # Names made up for this test.
    texts = ["Mrs Smith called. Smith said: Smithers, ask Prof. Dr. Jane Miller. Miller's out.", "Smith and Miller"]
    new = [r.text for r in surrogates.replace_personal_data(table(spark, texts), "key").orderBy("doc_id").collect()]
    found = re.fullmatch(r"Mrs (\w+) called\. (\w+) said: Smithers, ask Prof\. Dr\. (\w+) (\w+)\. (\w+)'s out\.", new[0])
    assert found[1] == found[2] != "Smith" and found[3] != "Jane" and found[4] == found[5] != "Miller"
    assert new[1] == texts[1]


def test_toxic_words_and_stems_are_learned(spark):
    random = np.random.default_rng(11)
    texts = [f"{sentence(random, 40)} {'idiot' if k % 4 == 0 else 'ok'} {'zwqx' + sentence(random, 1) if k % 4 == 1 else ''} {sentence(random, 20)}" for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 < 2)) for k in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    rows = toxicity.find_toxic(table(spark, texts + [None, ""]), labels).collect()
    held_out = [r.is_toxic == (r.doc_id % 4 < 2) for r in rows if 300 <= r.doc_id < 400]
    assert np.mean(held_out) > 0.95 and not any(r.is_toxic for r in rows if r.doc_id >= 400)
    assert not any(r.is_toxic for r in toxicity.find_toxic(table(spark, texts[:3]), labels.limit(0)).collect())


def test_quality_is_learned_without_bad_examples(spark):
    random = np.random.default_rng(13)
    good = lambda k: k % 5 < 4
    texts = [(lambda s: s if good(k) else s.upper().replace(" ", "!! "))(sentence(random, 80)) for k in range(600)] + [None, ""]
    labels = spark.createDataFrame([(k, 1) for k in range(0, 600) if good(k) and k % 2], "doc_id long, quality int")
    rows = quality_model.score_quality(table(spark, texts), labels).collect()
    assert np.mean([r.predicted == good(r.doc_id) for r in rows if r.doc_id < 600 and r.held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_main_text_of_marked_and_unmarked_pages():
    # Invented pages.
    body = "<p>Some longer text, with commas, and more. Really.<p>Second&nbsp;part <a href=x>linked</a>, also\n long enough here."
    noise = "<nav><a>b</a></nav><div class='cookie-notice'>We use cookies.</div>", "<section id=comments><p>Great, thanks a lot! I love it.</p></section><footer>c</footer>"
    expected = "Some longer text, with commas, and more. Really.\nSecond part linked, also long enough here."
    assert page_text.main_text(f"<body>{noise[0]}<article>{body}</article>{noise[1]}") == expected
    assert page_text.main_text(f"<body>{noise[0]}<div>{body}</div>{noise[1]}") == expected
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<script>var t='</p>'</script>") == ""


# Invented page text.
LONG = "<p>A main text is long, has commas, and goes on. It says a lot; it really does.</p>" * 4
LONG_TEXT = "\n".join(["A main text is long, has commas, and goes on. It says a lot; it really does."] * 4)


def test_main_text_beside_teasers_marked_as_articles():
    cards = "".join(f"<article><h3>Card {k}</h3><p>Short teaser</p></article>" for k in range(5))
    assert page_text.main_text(f"<body>{cards}<div>{LONG}</div></body>") == LONG_TEXT
    assert page_text.main_text(f"<body><article>{LONG}<ul><li>one<li>two</ul></article></body>") == f"{LONG_TEXT}\none\ntwo"


@pytest.mark.parametrize("wrapper", ["div class='layout with-sidebar'", "form", "div id=search"])
def test_wrappers_named_like_boilerplate_keep_the_main_text(wrapper):
    end, side = f"</{wrapper.split()[0]}>", "<div class=sidebar><p>Popular, now.</p></div>"
    assert page_text.main_text(f"<body><{wrapper}><article>{LONG}</article>{side}{end}<div>More</div></body>") == LONG_TEXT
    assert page_text.main_text(f"<body><{wrapper}><div>{LONG}</div>{side}{end}</body>") == LONG_TEXT


@pytest.mark.parametrize("tag", ['p class="x""', "p title='it's'", 'p class="a > b"', "p data-x=1'", 'p "', "p a = 'b' c"])
def test_broken_attributes_leave_no_markup(tag):
    assert page_text.main_text(f"<div>{LONG}<{tag}>A last line, of the same kind. It ends here.</p></div>") == f"{LONG_TEXT}\nA last line, of the same kind. It ends here."


@pytest.mark.parametrize("part", ["<b>word, </b>", "<b>word, ", "<a ", "<b> </i>", "<div>x, y. ", "<!", "<script ", "<p a='", "</b", "<b><div></b>", "<form>a, b. "])
def test_time_grows_with_the_page(part):
    import time

    def seconds(size):
        page, start = part * (size // len(part)), time.perf_counter()
        page_text.main_text(page)
        return time.perf_counter() - start

    assert seconds(2_000_000) < 12 * max(seconds(250_000), 0.05)


def test_surrogates_of_compound_names_addresses_and_cards(spark):
    # Personal data made up for this test.
    texts = ["Mr O'Brien met Mrs Smith-Jones. Smith-Jones left; O'Brien stayed. Mr Brown's hat is Brown's.",
             "from 2001:db8::8a2e:370:7334 or fe80:0:0:0:1:2:3:4 at 12:30:45", "card 4111 1111 1111 1111, not 4111 1111 1111 1112"]
    new = [r.text for r in surrogates.replace_personal_data(table(spark, texts), "key").orderBy("doc_id").collect()]
    found = re.fullmatch(r"Mr (\w'\w+) met Mrs (\w+-\w+)\. (\S+) left; (\S+) stayed\. Mr (\w+)'s hat is (\w+)'s\.", new[0])
    assert found[1] == found[4] != "O'Brien" and found[2] == found[3] != "Smith-Jones" and found[5] == found[6] != "Brown"
    import ipaddress
    addresses = re.findall(r"\S*:\S*:\S*", new[1])
    assert all(ipaddress.ip_address(x) for x in addresses[:2]) and addresses[2] == "12:30:45" and not set(addresses[:2]) & set(texts[1].split())

    def valid(number):
        digits = [int(c) for c in reversed(number) if c.isdigit()]
        return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0

    cards = re.findall(r"[0-9]{4}(?: [0-9]{4}){3}", new[2])
    assert [valid(c) for c in cards] == [True, False] and cards[0][:-1] == cards[1][:-1] != "4111 1111 1111 111"


def test_columns_with_names_of_results_stay(spark):
    # Made-up rows.
    docs = table(spark, ["Mr Smith", None]).withColumns({"n_replaced": F.lit("own"), "_found": F.lit(1), "is_toxic": F.lit("own"), "toxicity": F.lit("own")})
    rows = surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert [(r.n_replaced, r._found, r.n_replaced_) for r in rows] == [("own", 1, 1), ("own", 1, 0)]
    labelled = table(spark, ["you idiot", "hello there"] * 20).withColumn("is_toxic", F.lit("own"))
    model = toxicity.train(labelled, spark.createDataFrame([(k, 1 - k % 2) for k in range(40)], "doc_id long, toxic int"))
    assert {(r.text, r.is_toxic) for r in toxicity.without_toxic(labelled, model).collect()} == {("hello there", "own")}


def test_the_class_prior_comes_from_all_documents(spark):
    random = np.random.default_rng(17)
    good = lambda k: k % 4 == 0
    texts = [(lambda s: s if good(k) else s.upper().replace(" ", "!! "))(sentence(random, 60)) for k in range(400)]
    styles, trusted = quality_model.measured(table(spark, texts)), spark.range(0, 400, 8).withColumnRenamed("id", "doc_id")
    assert quality_model.train(styles, trusted).prior == pytest.approx(0.25, abs=0.05)
    above = quality_model.shares_above(styles, lambda x: x[:, 0], np.array([-np.inf, np.inf]))
    assert list(above) == [1, 0]


def test_short_and_dotted_credentials_are_found_by_format(spark):
    random = np.random.default_rng(19)
    # Credentials made up for this test; one of them has a sign that no other has.
    value = lambda: "".join(random.choice(list("abcdef"), 3)) + "." + "".join(random.choice(list("0123456789"), 6))
    texts = [f"token: {value()}" for _ in range(100)] + ["token: ABC+12+XYZ", f"so {value()}. Then 12.05.2021, chapter-12 or abcdef and v1.2.3-beta, x86_64."]
    rows = {r.doc_id: r.spans for r in secrets.find_secrets(table(spark, texts)).collect()}
    assert rows[101] == "format:3:13" and rows[100] == "assign:0:17"
