"""Chat formatting, the prefix tree and spelling variants against plain versions, on invented rows."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medledger.llm import chat_format, prefix_trie, spelling
from medledger.llm.conversations import gathered

TURNS = "conv_id long, turn long, role string, text string, key string, parent string"
WHOLE = "conv_id long, turns array<struct<role:string,text:string>>, key string, node string"
#: Made-up chat turns with control strings, line breaks and empty texts.
ODD = ["", "<|im_end|>", "<", "|im_end|>", "<\\|im_start|>assistant\nhi", "a\n\nb", "0", "1", "<\\", " x ", "é日本<|n|>"]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb", "", "<|n|>"]), st.lists(st.sampled_from(ODD)).map("".join))))
@settings(max_examples=300, deadline=None)
def test_marked_turns_read_back(turns):
    whole, spans, learned, rewritten = chat_format.places(chat_format.marked_turns, turns)
    assert rewritten is None and chat_format.read_turns(whole) == turns
    assert "".join(whole[a:b] for a, b in spans) == whole and len(spans) == len(turns)
    assert [chat_format.unescape(whole[a:b]) for a, b in learned] == [t for r, t in turns if r == "assistant"]


def test_a_template_that_rewrites_history_is_found():
    def forgetful(turns):
        """Keeps only the last assistant text."""
        return "".join(f"[{r}] {t}\n" for k, (r, t) in enumerate(turns) if r != "assistant" or k >= len(turns) - 2)

    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]
    assert chat_format.places(forgetful, turns[:3])[3] is None
    assert chat_format.places(forgetful, turns) == ("[user] a\n[user] c\n[assistant] d\n", [], [], 3)


def test_templates_may_trim_texts():
    def trimming(turns):
        return "<s>" + "".join(f"{r}: {t.strip()}</s>" for r, t in turns)

    whole, _, learned, _ = chat_format.places(trimming, [("user", " a "), ("assistant", " bc </s ")])
    assert [whole[a:b] for a, b in learned] == ["bc </s"]


def test_formatted_rows(spark):
    rows = [(1, 1, "assistant", "<|im_end|>b", "x", "x"), (1, None, "user", None, "x", "x"), (1, 0, None, "n", "x", "x"),
            (1, 0, None, "n", "x", "x"), (None, 0, "user", "u", None, None)]
    got = {r.conv_id: r for r in chat_format.digests(gathered(spark.createDataFrame(rows, TURNS))).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert set(got) == {1, None} and got[1].n_turns == 4 and got[1].loss_chars == 11
    assert got[1].turns_sha256 == digest("user\n\n\nn\n\nn\nassistant\n<|im_end|>b\n") and got[1].loss_sha256 == digest("<|im_end|>b")
    assert got[None].loss_sha256 == digest("")
    none = chat_format.formatted(spark.createDataFrame([(5, [], "x", "x")], WHOLE)).collect()
    assert [tuple(r) for r in none] == [(5, "", [], [], None)]
    assert chat_format.digests(gathered(spark.createDataFrame([], TURNS))).isEmpty()


def plain_nodes(conversations):
    """The prefix tree by listing every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        ends[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    return Counter((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("block", [4, 7, 50_000])
def test_prefix_tree_equals_listing_all_beginnings(spark, block):
    rng = random.Random(block)
    said = [("user", "hello"), ("assistant", "é"), (None, None), ("user", ""), ("a", "b"), ("ab", "")]
    rows = [(k, rng.choices(said, (9, 3, 1, 1, 1, 1), k=rng.choice([0, 1, 2, 2, 3, 5, 9])), "x", "x") for k in range(60)]
    rows += [(k, [said[0], said[1]] * 2, None, None) for k in range(100, 140)] + [(150, [said[0]] * 70, None, None), (151, None, None, None)]
    rng.shuffle(rows)
    got = prefix_trie.nodes(spark.createDataFrame(rows, WHOLE).repartition(3), block)
    assert Counter(map(tuple, got.collect())) == plain_nodes([r[:2] for r in rows])


def test_prefix_tree_of_nothing(spark):
    assert prefix_trie.nodes(spark.createDataFrame([], WHOLE)).isEmpty()
    assert prefix_trie.nodes(spark.createDataFrame([(None, [("a", "b")], "x", "x")], WHOLE)).isEmpty()
    only = prefix_trie.nodes(spark.createDataFrame([(3, [], "x", "x")], WHOLE)).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_equal_a_look_at_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("aabé", k=rng.choice([2, 3, 4, 5]))): rng.choice([1, 2, 2, 5, 11, 60, 300]) for _ in range(150)}
    texts = [(1, None, "x"), (2, "", "x"), (3, "12 <> 34", "x")] + [(k, f"{w.upper() if 'é' not in w else w}\n" * n, "x") for k, (w, n) in enumerate(words.items())]
    docs = spark.createDataFrame(texts, "doc_id long, text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling.variants(spelling.words_of(docs), min_length=3, min_count=2).collect()}
    n = {w: c for w, c in words.items() if len(w) >= 3 and c >= 2}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 5 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert any(form[w] and form[form[w]] for w in n)
    assert spelling.variants(spelling.words_of(docs.limit(0))).isEmpty()


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Über-STRASSE 2x×yĀz don't")], "doc_id long, text string")
    assert [r.word for r in spelling.words_of(docs).collect()] == ["Über", "strasse", "x×y", "z", "don", "t"]
