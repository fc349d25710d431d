"""Held-out accuracy and odd rows of the learned operators.  Texts and personal data are made up for the tests."""

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from stockpulse.llm import languages
from stockpulse.llm.languages import drop_unidentified, fit_prototypes, identify_language
from stockpulse.llm.minhash import add_fingerprints, as_hex, likeness
from stockpulse.llm.personal_data import _bucket, _EMAIL, find_personal_data, find_spans, fit_field, passes_luhn, pattern_spans
from stockpulse.llm.quality import fit_neighbourhood, score_quality
from stockpulse.llm.semi_markov import SemiMarkovField

WORDS = {"en": "the of and with this that from have", "de": "der die und nicht einer auch über für", "fr": "le les des être où déjà vous avec"}


def _text(rnd, lang, words=30):
    return " ".join(rnd.choice(WORDS[lang].split()) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rnd = random.Random(1)
    rows = [(i, _text(rnd, lang := rnd.choice(list(WORDS))), lang, "x") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    prototypes = fit_prototypes(docs.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, None, "x"), (901, "12 !?", "en", "x"), (902, "", "en", "x")], docs.schema)
    found = {r["doc_id"]: r for r in identify_language(docs.union(odd), prototypes).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _ in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and found[900]["lang_score"] == 0
    kept = drop_unidentified(docs.union(odd))
    assert kept.columns == docs.columns and kept.count() == len(rows)
    assert drop_unidentified(docs.limit(0)).count() == 0


def test_texts_unlike_the_learned_languages_are_kept(spark):
    rnd = random.Random(9)
    rows = [(i, _text(rnd, lang := rnd.choice(list(WORDS))), lang) for i in range(60)]
    for i in range(60, 260):  # made-up words in Cyrillic and Chinese letters
        first, last = ((0x430, 0x44F), (0x4E00, 0x9000))[i % 2]
        rows.append((i, " ".join("".join(chr(rnd.randint(first, last)) for _ in range(5)) for _ in range(100)), None))
    docs = spark.createDataFrame([*rows, (900, "12 !?", None), (901, None, None)], "doc_id long, text string, lang string")
    want = {r[0] for r in rows}
    assert {r["doc_id"] for r in drop_unidentified(docs).collect()} == want
    assert {r["doc_id"] for r in drop_unidentified(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == want


def test_text_vectors_do_not_depend_on_the_block_size(monkeypatch):
    rnd = random.Random(7)
    texts = [_text(rnd, lang) for lang in WORDS] + [None, "", "".join(chr(rnd.randint(0x4E00, 0x9000)) for _ in range(900))]
    whole = languages.text_vectors(texts)
    monkeypatch.setattr(languages, "_GRAM_BLOCK", 100)
    assert (languages.text_vectors(texts) == whole).all()


def test_quality_fit_takes_an_id_that_many_rows_share_once(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(500)] + [(2, "OTHER!"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0), (None, 1)], "doc_id long, quality int")
    assert sorted(fit_neighbourhood(docs, labels).labels) == [0, 0, 1]


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(2)
    good = [(i, _text(rnd, "en").capitalize() + ".", 1) for i in range(0, 200, 2)]
    bad = [(i, " ".join(w.upper() + "!!" for w in _text(rnd, "en").split()), 0) for i in range(1, 200, 2)]
    docs = spark.createDataFrame(good + bad + [(500, None, None), (501, "", None)], "doc_id long, text string, quality int")
    model = fit_neighbourhood(docs, docs.where("doc_id < 100"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert min(scores[i] for i, *_ in good) > 0.8 and max(scores[i] for i, *_ in bad) < 0.2
    assert scores[500] == scores[501] and 0 <= scores[500] <= 1
    assert fit_neighbourhood(docs, docs.limit(0)) is None
    assert score_quality(docs, None).first()["score"] == 0.5


def test_likeness_is_close_to_the_share_of_common_shingles(spark):
    rnd = random.Random(3)
    rows, want = [], []
    for i in range(60):
        words = [f"w{rnd.randint(0, 10**6)}" for _ in range(400)]
        other = words[: 400 - 6 * i] + [f"v{rnd.randint(0, 10**6)}" for _ in range(6 * i)]
        a, b = ({tuple(w[j : j + 5]) for j in range(396)} for w in (words, other))
        rows.append((" ".join(words), " ".join(other)))
        want.append(len(a & b) / len(a | b))
    rows += [(None, " "), ("one", "two"), ("Ab c", "ab  C")]
    docs = spark.createDataFrame(rows, "a string, b string")
    prints = add_fingerprints(docs, {"a": "x", "b": "y"}).select(likeness("x", "y"), as_hex("x")).collect()
    got = np.array([r[0] for r in prints])
    assert np.abs(got[:60] - want).max() < 0.15 and np.abs(got[:60] - want).mean() < 0.03
    assert got[60] == 1 and got[61] < 0.15 and got[62] == 1 and {len(r[1]) for r in prints} == {256}


def test_pattern_spans():
    text = "a.b@c-d.e.f, 10.0.0.255 10.0.0.256 +1 (555) 123-4567 4111 1111 1111 1111 4111 1111 1111 1112 x@y"
    found = [(text[s:e], kind) for s, e, kind in pattern_spans(text)]
    assert ("a.b@c-d.e.f", "email") in found and ("10.0.0.255", "ip") in found and len([k for _, k in found if k == "ip"]) == 1
    assert pattern_spans("card 4111-1111-1111-1111.") == [(5, 24, "card")] and passes_luhn("4111111111111111")
    rnd = random.Random(4)
    for _ in range(3000):
        text = "".join(rnd.choice("ab@@..-%é ") for _ in range(25))
        assert [(s, e) for s, e, k in pattern_spans(text) if k == "email"] == [m.span() for m in _EMAIL.finditer(text)]


def test_addresses_in_long_runs_of_digits():
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rnd = random.Random(8)
    for _ in range(3000):
        text = "".join(rnd.choice("12...x") for _ in range(25))
        want = [m.span() for m in plain.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(s, e) for s, e, k in pattern_spans(text) if k == "ip"] == want
    assert pattern_spans("7" * 300_000 + " 10.0.0.1")[-1] == (300_001, 300_009, "ip")


def test_added_spans_keep_clear_of_the_patterns():
    text = " ".join(f"a{i}@b.org key{i} 10.0.0.{i % 300}" for i in range(400))
    base, spans = find_spans(text, SemiMarkovField(("x", "secret"), {"span": np.array([0.0, 1.0])}))
    added = [s for s in spans if s[2] == "secret"]
    assert added and set(base) <= set(spans)
    assert all(end <= s or start >= e for start, end, _ in added for s, e, _ in base)


def test_field_finds_secrets_that_no_pattern_covers(spark):
    rnd = random.Random(5)
    secret = lambda: "".join(rnd.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f"{_text(rnd, 'en', 8)} token = \"{secret()}\" {_text(rnd, 'en', 8)} version {i}.0") for i in range(150)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_personal_data(docs, fit_field(docs.where("doc_id < 100"))).collect()}
    right = [[rows[i][1][s["start"] : s["end"]] for s in found[i]["spans"]] == [rows[i][1].split('"')[1]] for i in range(100, 150)]
    assert np.mean(right) > 0.9 and found[900]["spans"] == found[901]["spans"] == []
    assert fit_field(docs.limit(0)).weights == {}


def test_any_text_has_spans():
    model = SemiMarkovField(("x", "secret"), {"span": np.array([0.0, 1.0])})
    rnd = random.Random(9)
    for length in [1] * 40 + [30] * 3000:
        text = "".join(rnd.choice("7@\"'=:+-_. \npasswordé") for _ in range(length))
        base, spans = find_spans(text, model)
        assert set(base) <= set(spans) and all(0 <= s < e <= len(text) for s, e, _ in spans)
    assert find_spans("7", model)[1] == [(0, 1, "secret")]


def test_counts_of_all_patterns_match_plain_searches():
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    rnd = random.Random(10)
    for _ in range(3000):
        text = "".join(rnd.choice("0123456789 -+().x") for _ in range(60))
        digits = lambda m: "".join(c for c in m[0] if c.isdigit())
        cards = [m.span() for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
        phones = [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
        found = pattern_spans(text)
        assert [(s, e) for s, e, k in found if k == "card"] == cards and [(s, e) for s, e, k in found if k == "phone"] == phones


def test_long_lines_take_linear_time_and_long_secrets_stay_whole():
    model = SemiMarkovField(("x", "secret"), {("word before", "token"): np.array([0.0, 1.0]), ("length", _bucket(5000)): np.array([0.0, 1.0])})
    web_token = ".".join("abcDEF-_" * 200 + "x" * 66 for _ in range(3))  # 5,000 characters, only letters and signs
    text = "7 words " * 3_000 + "long " * 400_000 + f"token: {web_token}"
    started = time.monotonic()
    assert find_spans(text, model)[1] == [(len(text) - len(web_token), len(text), "secret")]
    assert time.monotonic() - started < 30


def test_rare_passwords_of_letters_are_learned(spark):
    rnd = random.Random(11)
    word = lambda n: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    rows = [(i, f"item {i} costs {rnd.randint(1, 99)} or {_text(rnd, 'en', 8)}") for i in range(5000)]
    rows = [(i, t + (f" password = {word(14)}" if i % 100 == 0 else "")) for i, t in rows]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_personal_data(docs.where("doc_id >= 4000"), fit_field(docs.where("doc_id < 4000"))).collect()}
    right = [len(found[i]["spans"]) == (i % 100 == 0) for i in found]
    caught = [[rows[i][1][s["start"] : s["end"]] for s in found[i]["spans"]] == [rows[i][1].split()[-1]] for i in range(4000, 5000, 100)]
    assert np.mean(right) > 0.99 and np.mean(caught) == 1


def test_best_division_equals_trying_all():
    rng = np.random.default_rng(6)
    for _ in range(30):
        spans = [(i, j, (f"{i}-{j}",)) for i in range(6) for j in range(i + 1, min(i + 3, 6) + 1)]
        model = SemiMarkovField(("a", "b"), {s[2][0]: rng.normal(size=2) for s in spans})
        value = lambda found: sum(model.weights[f"{i}-{j}"]["ab".index(k)] for i, j, k in found)

        def best(at):
            return max([0.0 if at >= 6 else best(at + 1), *(model.weights[f"{i}-{j}"].max() + best(j) for i, j, _ in spans if i == at)])

        assert abs(value(model.best(6, spans)) - best(0)) < 1e-9
