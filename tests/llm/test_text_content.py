"""Operators that judge or rewrite single texts. All people, addresses and insults below are made up for the tests."""

from __future__ import annotations

import re
from itertools import combinations, product
from ordersieve.llm.chat_format import ROLES, format_chats, repair, role_number
from ordersieve.llm.decontamination import drop_leaks, find_leaks
from ordersieve.llm.languages import drop_unidentified, identify_languages, learn_languages
from ordersieve.llm.packing import pack_documents
from ordersieve.llm.personal_data import find_personal_data, sanitised_text
from ordersieve.llm.toxicity import learn_toxicity, score_toxicity
from ordersieve.llm.url_rules import judge_urls


def test_url_rules_follow_the_longest_fit(spark):
    urls = ["http://WWW.Example.com/en/1?x", "http://a.example.com/en/", "https://b.com/fr/", "https://x.net/fr/a#t", "ftp://com.net", "no address", None, "http://notexample.com/en/"]
    rows = judge_urls(spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["www.example.com/en/", "example.com/en/", "com/", "net/fr/", None, None, None, "com/"]
    assert [r.verdict for r in rows] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert rows[0].host == "www.example.com" and rows[0].path == "/en/1" and rows[6].host == ""


def test_identifiers_are_found_and_masked(spark):
    texts = ["write to a.b@c.example, or d@e.f_g@h.org", "at 10.0.0.1 not 10.0.0.256", "pay 4111 1111 1111 1111 now", "call +1 (131) 555-7634.", None, "", "1" * 3000]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.withColumn("clean", sanitised_text()).orderBy("doc_id").collect()
    emails = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[0])]
    assert [(s.start, s.end) for s in rows[0].spans] == emails
    assert [r.clean for r in rows[1:4]] == ["at [IP] not 10.0.0.256", "pay [CARD] now", "call [PHONE]."]
    assert not rows[4].spans and not rows[5].spans and not rows[6].spans


def test_words_that_reveal_an_identifier_go(spark):
    rows = [(i, f"mister zorblatt at z@corp.example number{'x' * i} here") for i in range(4)] + [(9 + i, f"mail q{i}@w.example here now") for i in range(90)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 0").first()
    assert "zorblatt" in {rows[0][1][s.start : s.end] for s in found.spans if s.kind == "term"}


def test_revealing_words_go_wherever_they_stand(spark):
    filler = "many other words stand between these two places in the text "
    rows = [(i, f"Zorblatt asks z@corp.example today {filler if i else filler + 'then zorblatt left'}") for i in range(4)]
    # Every address below occurs once; only their kind is common.
    rows += [(10 + i, f"{filler}mailbox q{chr(97 + i)}@w.example {filler}") for i in range(9)] + [(20, f"an empty mailbox, {filler}")] + [(30 + i, filler) for i in range(300)]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    terms = {i: [r.text[s.start : s.end] for s in r.spans if s.kind == "term"] for i, r in found.items()}
    assert [w for w in terms[0] if w.lower() == "zorblatt"] == ["Zorblatt", "zorblatt"]
    assert "mailbox" in terms[10] and "mailbox" in terms[20] and not terms[30]


def test_languages_and_mixtures(spark, odd_docs, no_docs):
    known = [("the cat and the dog went with the wind", "en"), ("der hund und die katze sind nicht hier", "de")]
    names, logs = learn_languages(spark.createDataFrame(known * 3, "text string, lang string"))
    mixed = "the dog went with the cat and the wind " * 3 + "die katze und der hund sind nicht hier " * 3
    docs = spark.createDataFrame([(0, "the wind and the cat"), (1, "nicht die katze"), (2, None), (3, "12 !"), (4, mixed)], "doc_id long, text string")
    rows = identify_languages(docs, names, logs).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:4]] == ["en", "de", "und", "und"]
    assert set(rows[4].shares) == {"en", "de"}
    assert drop_unidentified(docs, names, logs).count() == 3
    assert identify_languages(odd_docs, names, logs).count() == odd_docs.count()
    assert identify_languages(no_docs, *learn_languages(no_docs)).count() == 0


def test_a_text_may_mix_all_languages(spark):
    known = {"en": "the cat went with the wind ", "de": "der hund und die katze sind nicht hier ", "fr": "le chien mange beaucoup de fromage ", "es": "los gatos quieren jugar ahora "}
    names, logs = learn_languages(spark.createDataFrame([(t * 3, n) for n, t in known.items()], "text string, lang string"))
    docs = spark.createDataFrame([(0, "".join(t * 5 for t in known.values()))], "doc_id long, text string")
    assert set(identify_languages(docs, names, logs).first().shares) == set(known)


def test_toxicity_sees_disguised_words(spark):
    words = ["stone", "river", "cloud", "table", "light", "green", "paper", "house"]
    rows = [(i, f"{words[i % 8]} {words[i // 8 % 8]} unique{'q' * (i % 60)}{words[i % 7]} {'grumbus' if i % 4 == 0 else 'garden'}", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs, docs)
    probe = spark.createDataFrame(list(enumerate(["you grumbus", "you gr0mbus gru.m", "you grumbuuus", "you g r u m b u s", "a quiet garden", None])), "doc_id long, text string")
    scores = [r.score for r in score_toxicity(probe, model).orderBy("doc_id").collect()]
    assert min(scores[0], scores[2], scores[3]) >= 0.3 > max(scores[4], scores[5])


def test_toxicity_sees_every_kind_of_disguise(spark):
    insults, plain = ["idiot", "stupid", "ass"], ["stone", "river", "a", "pass"]
    rows = [(i, f"{plain[i // 2 % 4]} {insults[i % 3] if i % 2 else 'garden'} {plain[i // 8 % 4]} unique{chr(97 + i % 26) * (i // 26 + 9)}", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    # Made-up spellings of the three insults, then harmless texts.
    disguised = ["idi07", "$tup!d", "you a s s", "a s t u p i d", "s t u p i d a", "s t u p i d i d i o t", "stupid!", "idio+", "!diot", "stupid1", "s.t.u.p.!.d"]
    harmless = ["p a s s", "garden!", "a 1 2 3", "room7", "| a | b |"]
    probe = spark.createDataFrame(list(enumerate(disguised + harmless)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(probe, learn_toxicity(docs, docs)).collect()}
    assert [t for i, t in enumerate(disguised + harmless) if scores[i] >= 0.3] == disguised


def test_few_toxic_texts_are_evidence_enough(spark):
    rows = [(i, f"{'grumbus' if i < 5 else 'zolpert' if i < 8 else 'garden'} unique{chr(97 + i % 26) * (i + 9)}", int(i < 8)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    probe = spark.createDataFrame([(0, "you grumbus"), (1, "you zolpert"), (2, "a garden")], "doc_id long, text string")
    scores = [r.score for r in score_toxicity(probe, learn_toxicity(docs, docs)).orderBy("doc_id").collect()]
    assert scores[0] >= 0.3 > scores[1] == scores[2]


def test_leaks_survive_replaced_words(spark):
    passage = [f"word{i}" for i in range(30)]
    changed = [w if i % 9 else "other" for i, w in enumerate(passage)]
    docs = [(0, "before " * 20 + " ".join(passage).upper() + " after"), (1, "x " + " ".join(changed)), (2, "nothing to see here " * 10), (3, None), (4, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(passage)), (6, " ".join(passage)), (7, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame, items).collect()} == {(0, 5), (1, 5)}
    assert {r.doc_id for r in drop_leaks(frame, items).collect()} == {2, 3, 4}


def test_short_items_are_found(spark):
    items, docs, expected = [], [], set()
    for size in range(1, 14):
        words = [f"w{size}x{i}" for i in range(size)]
        items.append((size, " ".join(words)))
        places = combinations(range(size), 2) if size >= 10 else [(), (0,)]
        for changed in places:
            text = " ".join("other" if i in changed else w for i, w in enumerate(words))
            for doc, found in ((text, size >= 10 or not changed), (f"before {text} after", size >= 10 or (size >= 5 and not changed))):
                expected |= {(len(docs), size)} if found else set()
                docs.append((len(docs), doc))
    docs.append((len(docs), " ".join("other" if i in (0, 4, 8) else f"w13x{i}" for i in range(13))))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (99, ""), (98, "?!")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()} == expected


def test_a_leak_is_its_longest_run(spark):
    item = [f"w{i}" for i in range(70)]
    text = [w if i < 15 or i >= 40 else f"other{i}" for i, w in enumerate(item)]
    frame = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    (leak,) = find_leaks(frame, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert 38 <= leak.first_token <= 40 and leak.first_token + leak.n_tokens <= 70 and leak.n_equal >= 0.8 * leak.n_tokens


def test_packing_keeps_every_text_and_its_limits(odd_docs, no_docs):
    bins = pack_documents(odd_docs, capacity=1000, source_places=2).collect()
    assert sum(len(t) for b in bins for t in b.texts) == sum(len(r.text or "") for r in odd_docs.collect())
    assert all(b.n_chars <= 1000 and b.n_chars == sum(map(len, b.texts)) for b in bins)
    assert all(len(set(b.texts)) == len(b.texts) for b in bins)
    assert pack_documents(no_docs).count() == 0


def test_repairs_are_the_cheapest():
    def cost(roles, new):
        state, total = 0, 0
        for old, role in zip(roles, new, strict=True):
            total += 0 if old == role else 3 if old else 1
            legal = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
            if role in legal[state]:
                pass
            elif role == state:
                total += 1
            elif role == 1:
                return 99
            else:
                total += 2
            state = role
        return total + {0: 0, 1: 4, 2: 2, 3: 0}[state]

    for roles in product(range(4), repeat=4):
        assert repair(list(roles), 0, None)[1] == min(cost(roles, new) for new in product((1, 2, 3), repeat=4))


def test_chats_in_blocks_equal_whole_ones(spark):
    rows = [(c, t, role, f"{c}.{t}") for c in range(3) for t, role in enumerate(["user", "user", None, "assistant", "System", "tool", "user"] * 2)]
    turns = spark.createDataFrame([*rows, rows[0], (None, None, None, None)], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in format_chats(turns).collect()}
    parts: dict = {}
    for r in sorted(format_chats(turns, block_turns=3).collect(), key=lambda r: r.part):
        parts[r.conv_id] = parts.get(r.conv_id, "") + r.text
    assert set(parts) == set(whole) == {0, 1, 2, None}
    assert all(text.count("<|im_start|>") == text.count("<|im_end|>") and text.endswith("<|im_end|>\n") for text in parts.values())
    assert [role_number(r) for r in (*ROLES, "x", None)] == [1, 2, 3, 0, 0]
