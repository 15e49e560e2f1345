"""Text operators against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tributary.llm import bpe, chat, components, decontaminate, jobs, language, pii, simhash, urls

# All personal data below is made up for the tests.
PII_TEXTS = [
    (1, "Write to ann.b@mail.example.com, call +1 (988) 555-2485 or visit 10.0.255.1 and 10.0.256.1."),
    (2, "card 4111 1111 1111 1111 and 4111-1111-1111-1112, é@x.y a@b.c-d.e%f@g.h"),
    (3, None),
    (4, ""),
    (5, "ñ" * 50 + " 1.2.3.4.5.6.7.8 +12345678 x +1234567 x@y x@y. x@y.z."),
    (6, "IBAN GB82 WEST 1234 5698 7654 32 or DE89370400440532013000, not DE88370400440532013000"),
    (7, "visa card 378282246310005; number 378282246310005"),
    (8, "a" * 200_000 + "@" + "b." * 5_000 + "c " + "1" * 50_000 + " 0000000000000000"),
    (8, "repeated key 192.168.0.1"),
    (None, "x@y.zz"),
]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (2 if i % 2 else 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    out = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda m=m: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda digits=digits: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda digits=digits: 8 <= len(digits) <= 15,
            }[kind]()
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_personal_data_matches_plain_patterns(spark):
    small = [(i, t) for i, t in PII_TEXTS if len(t or "") < 10_000]
    rng = random.Random(1)
    small += [(100 + i, "".join(rng.choice("ab1234567890.@+- ()é") for _ in range(120))) for i in range(150)]
    df = spark.createDataFrame(small, "doc_id bigint, text string")
    rows = pii.find_spans(df).select("text", "spans").collect()
    assert len(rows) == len(small)
    for r in rows:
        base = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in pii.BASE_KINDS]
        assert base == plain_spans(r["text"])
        assert all((r["text"] or "")[s["start"] : s["end"]] == s["value"] for s in r["spans"])

    found = pii.find_spans(df)
    for r in found.select("text", *pii.span_digests(found)).collect():
        base = plain_spans(r["text"])
        assert [r[f"n_{k}"] for k in pii.BASE_KINDS] == [sum(s[0] == k for s in base) for k in pii.BASE_KINDS]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r["base_sha256"] == sha256(listed.encode()).hexdigest() and r["spans"].startswith(listed)


def test_personal_data_added_kinds_and_long_texts(spark):
    df = spark.createDataFrame(PII_TEXTS, "doc_id bigint, text string")
    found = {(r["doc_id"], (r["text"] or "")[:5]): r["spans"] for r in pii.find_spans(df).collect()}
    ibans = [s["value"] for s in found[(6, "IBAN ")] if s["kind"] == "iban"]
    assert ibans == ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    assert [s["kind"] for s in found[(7, "visa ")]] == ["short_card"]  # only the number beside a context word
    assert [s["kind"] for s in found[(8, "aaaaa")]][:1] == ["email"]
    empty = pii.find_spans(df.limit(0))
    assert empty.count() == 0


def test_context_counts_for_each_number_of_a_list(spark):
    """Test card numbers in lists, longer than one run of matches too; the words may come before or after."""
    a, b = "378282246310005", "371449635398431"
    texts = {
        f"Amex: {a}, {b}": 2, f"{a}, {b} and {a} (amex)": 3, "My card\n" + f"{a}\n{b}\n" * 700: 1400,
        f"{a}; {b}": 0, f"amex {a}; order {b}": 1,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: len(r["spans"]) for r in pii.find_spans(df).collect()} == texts


def test_ibans_with_groups_of_letters(spark):
    """Published examples of account numbers, with and without spaces, next to words in capitals."""
    ibans = [
        "MU17 BOMM 0101 1010 3030 0200 000M UR", "MU17BOMM0101101030300200000MUR", "SC18 SSCB 1101 0000 0000 0000 1497 USD",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32",
    ]
    df = spark.createDataFrame([(i, f"PAY {v} EUR 12") for i, v in enumerate(ibans)], "n int, text string")
    found = {r["n"]: [s["value"] for s in r["spans"] if s["kind"] == "iban"] for r in pii.find_spans(df).collect()}
    assert found == {i: [v] for i, v in enumerate(ibans)}


def test_masking(spark):
    df = spark.createDataFrame([(1, "é a@b.cc or +1 988 555 2485!"), (2, None), (3, "clean")], "doc_id bigint, text string")
    masked = {r["doc_id"]: r["text"] for r in pii.mask(pii.find_spans(df)).collect()}
    assert masked == {1: "é [email] or [phone]!", 2: None, 3: "clean"}


def test_personal_data_in_texts_with_very_many_matches(spark, tmp_path):
    """Many numbers, addresses and overlapping spans in one text: right places and masks, in reasonable time."""
    rng = random.Random(3)
    units = ["é 12 34 5 ", "a@b.cd ", "10.0.0.1@x.yz;", "+1 988 555 2485, ", "10.1.2.3 ", "4111 1111 1111 1111. "]
    texts = ["".join(rng.choice(units) for _ in range(n)) for n in (499, 1_200, 20_000)] + ["12 a " * 50_000]
    spark.createDataFrame([(t,) for t in texts], "text string").write.parquet(str(tmp_path / "texts"))
    df = spark.read.parquet(str(tmp_path / "texts"))
    found = {r["text"]: r["spans"] for r in pii.find_spans(df).collect()}
    masked = sorted(r["text"] for r in pii.mask(pii.find_spans(df)).collect())
    expected = []
    for text in texts:
        spans = plain_spans(text)
        assert [(s["kind"], s["start"], s["end"]) for s in found[text] if s["kind"] in pii.BASE_KINDS] == spans
        at, pieces = 0, []
        for kind, start, end in sorted(((s["kind"], s["start"], s["end"]) for s in found[text]), key=lambda s: (s[1], -s[2])):
            if start >= at:
                pieces += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        expected.append("".join(pieces) + text[at:])
    assert masked == sorted(expected)


def test_url_rules(spark):
    rows = [
        (1, "https://a.Example.NET/en/1?x=/fr/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "https://example.net/de/1", "example.net", "/de/1", "net/", "block"),
        (3, "http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        (4, "http://example.com/de/x", "example.com", "/de/x", "example.com/de/", "block"),
        (5, "http://w.x.org/fr/#a", "w.x.org", "/fr/", "org/fr/", "allow"),
        (6, "http://x.net", "x.net", "", None, "allow"),
        (7, None, "", "", None, "allow"),
        (8, "no scheme", "", "", None, "allow"),
        (9, "http://m.ads-track.example.com/en/4", "m.ads-track.example.com", "/en/4", None, "block"),
        (9, "http://a?b://c.net/", "a", "", None, "allow"),
    ]
    df = spark.createDataFrame([(r[0], r[1], "kept") for r in rows], "page_id bigint, url string, extra string")
    got = urls.judge(df.withColumn("rule", F.lit(1)), urls.rule_table(spark)).select("page_id", "url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows, key=repr)


def test_chat_round_trip(spark):
    # Made-up turns with control strings inside.
    rows = [
        (-1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
        (-1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
        (2, 1, "assistant", "é<\\|x<"),
        (2, None, None, None),
        (2, 0, "us\ner<|", "a\nb"),
        (2, 1, "assistant", "é<\\|x<"),
        (None, 0, "assistant", ""),
    ]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in jobs.chat_digests(df).collect()}
    by_conv: dict = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert set(got) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort()
        said = "".join(f"{r}\n{t}\n" for _, r, t in turns)
        loss = "".join(t for _, r, t in turns if r == "assistant")
        r = got[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), sha256(loss.encode()).hexdigest())


def test_chat_parts_become_placeholders(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 1568), ("audio", None, "b.wav", 100), ("document", None, "c.pdf", None)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn bigint, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(df).first()
    assert row["formatted"] == "<|im_start|>user\nsee <\\|image|><|image|><|audio|><|document|><|im_end|>\n"
    assert [(a["kind"], a["ref"], a["tokens"]) for a in row["attachments"]] == [("image", "a.png", 2), ("audio", "b.wav", 3), ("document", "c.pdf", 1000)]
    assert row["attachment_tokens"] == 1005 and row["loss"] == []
    assert all(row["formatted"][a["position"] :].startswith(f"<|{a['kind']}|>") for a in row["attachments"])


def plain_contamination(text, items):
    def words(t):
        return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        for i in range(max(1, len(w) - 9)) if w else ():
            window = w[i : i + 10]
            for j in range(len(doc) - len(window) + 1):
                if doc[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("max_words", [500_000, 20])
def test_test_passages_match_plain_search(spark, max_words):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "be", "Se", "é", "x1", "ñandú"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 10, 14])))) for i in range(12)]
    items += [(3, items[3][1]), (None, items[4][1]), (50, None), (51, "--"), (10, "lone")]
    texts = [", ".join(word() for _ in range(60)) for _ in range(60)]
    texts += [f"{t[:100]} -- {items[i % 12][1].upper()} {t[100:]}" for i, t in enumerate(texts[:24])]
    texts += [None, "", "lone", "Lone lone", "alone", items[5][1], items[5][1]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("items", F.lit("clash"))
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.find_test_passages(df, tests, max_words=max_words).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r["n_words"], r["n_hit"], r["items"]) == plain_contamination(r["text"], items)
        for p in r["passages"]:
            inside = r["text"][p["start"] : p["end"]]
            assert len(decontaminate.words_of(inside.encode())) == p["last"] - p["first"] + 1
    assert decontaminate.find_test_passages(df, tests.limit(0), max_words=max_words).where("n_hit > 0").count() == 0
    assert decontaminate.find_test_passages(df.limit(0), tests, max_words=max_words).count() == 0


def test_languages_held_out_accuracy_and_odd_texts(spark):
    syllables = {"en": ["the", "and", "ing", "th", "er"], "de": ["und", "sch", "ein", "ich", "ü"], "fr": ["eau", "que", "é", "ou", "tion"], "es": ["ción", "los", "ñ", "rr", "do"]}
    rng = random.Random(5)
    rows = []
    for i in range(400):
        lang = rng.choice(list(syllables))
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(rng.choice([5, 40]))), lang))
    rows += [(401, None, "en"), (402, "!!! 123", "en"), (403, "", None), (404, "the anding" * 50_000, None), (None, "thth erand thing", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("score", F.lit("clash"))
    model = language.fit(df.where("doc_id % 2 = 0"))
    got = language.predict(df, model).collect()
    assert len(got) == len(rows)
    held_out = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 2]
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) / len(held_out) > 0.97
    by_id = {r["doc_id"]: r["lang_pred"] for r in got}
    assert [by_id[i] for i in (401, 402, 403, 404, None)] == ["und", "und", "und", "en", "en"]
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = language.predict(df, language.fit(df.limit(0)))
    assert {r[0] for r in nothing.select("lang_pred").distinct().collect()} == {"und"}


def plain_fingerprint(text):
    from xxhash import xxh64_intdigest

    words = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(nodes: dict, linked) -> dict:
    """The smallest key reachable from every key."""
    name = {k: k for k in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            if (name[a], name[b]) != (low, low):
                name[a] = name[b] = low
                changed = True
    return name


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdé", k=3))
    texts = [" ".join(word() for _ in range(rng.choice([1, 2, 3, 40, 300]))) for _ in range(120)]
    for base in texts[:60]:
        words = base.split()
        words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [texts[5].upper().replace("É", "é"), texts[5], None, "", " \n", "\xa0", "word " * 70_000]
    rows = list(enumerate(texts, 10))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("clash"))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    names = plain_components(prints, links)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", names[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_tree_search_loses_no_link(spark):
    rng = random.Random(11)
    centres = [rng.getrandbits(64) for _ in range(400)]
    points = set(centres)
    for c in centres[:100]:
        for _ in range(3):
            points.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4]))))
    hub = centres[0]
    points |= {hub ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in points]
    df = spark.createDataFrame(signed, "fingerprint bigint")
    links = simhash.link_fingerprints(df, leaf=20, block=64)
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    pairs = [(a[0], b[0]) for a in signed for b in signed if a < b and ((a[0] ^ b[0]) & (1 << 64) - 1).bit_count() <= 3]
    names = plain_components({p[0]: 0 for p in signed}, pairs)
    linked = {x for p in pairs for x in p}
    assert got == {p: names[p] for p in linked}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (1, 0), (200, 201), (200, 201)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in components.connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}


def test_encoding_equals_whole_texts(spark, monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    texts = [
        "Hello hello  World's 'S it'll\t12,345 don't", None, "", " \n ", "é e\u0301 \u0301x İstanbul ΣΑΣ ß ﬁ 中文字 \U0001f600\x00y",
        "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "non\xa0breaking\u2003space\x1cfile\x85line", "x" * 30_000 + " ", "same words same words " * 9_000,
        "Hello hello  World's 'S it'll\t12,345 don't",
    ]
    monkeypatch.setattr(bpe, "CHUNK_WORDS", 7)
    df = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id bigint, text string").withColumn("ids", F.lit("clash"))
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(df, path), path).collect()}
    assert {r["doc_id"]: r["decoded"] for r in bpe.encode(df, path, decoded=True).collect()} == {i: r["decoded"] for i, r in got.items()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = reference.encode(text or "", add_special_tokens=False).ids
        row = got[i if i else None]
        assert bytes(row["ids"]) == b"".join(n.to_bytes(4, "little") for n in want)
        assert row["n_tokens"] == len(want)
        assert row["decoded"] == reference.decode(want, skip_special_tokens=False)
    assert bpe.encode(df.limit(0), path).count() == 0
