"""Near words and forms against plain comparisons of all pairs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from stridekit.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abé", min_size=3, max_size=3), max_size=25), st.sets(st.text("abé", min_size=4, max_size=4), max_size=40))
def test_the_composed_machine_accepts_each_near_pair_once(words, longer):
    got = list(spelling.one_edit_apart(spelling.acceptor(sorted(words)), spelling.acceptor(sorted(longer))))
    want = {frozenset((a, b)) for a in words for b in words | longer if near(a, b)}
    assert len(got) == len(want) and set(map(frozenset, got)) == want


def test_the_acceptor_is_minimal():
    words = sorted(a + b + c for a in "abc" for b in "xyz" for c in "12")
    seen, todo = {}, [spelling.acceptor(words)]
    while todo:
        state = todo.pop()
        if id(state) not in seen:
            seen[id(state)] = state
            todo += state.values()
    assert len(seen) == 5  # one state after each letter, and the mark for endings


WORDS = {"banana": 60, "bananas": 12, "bannana": 7, "banena": 2, "banane": 9, "anana": 99, "àlphabet": 5, "alphabet": 25, "alphabt": 5, "lphabet": 5,
         "lphabe": 1, "lphabets": 1, "xxxxxx": 5, "xxxxxxx": 5, "xxxxxxxx": 30, "zebras": 5, "zebra": 50, "aabbcc": 5, "aabbcd": 25, "aabbce": 25,
         "aabbdd": 125, "q" * 3000: 5, "q" * 2999: 25}


def plain(counts):
    vocabulary = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, close = {}, {}
    for w, n in vocabulary.items():
        close[w] = sorted((x for x in vocabulary if near(w, x)), key=lambda x: (-vocabulary[x], x))
        forms[w] = close[w][0] if close[w] and vocabulary[close[w][0]] >= 5 * n else None
    out = []
    for w, n in vocabulary.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, n, len(close[w]), vocabulary.get(forms[w])))
    return sorted(out)


def test_forms_and_roots(spark):
    rows = [(w, i) for w, n in WORDS.items() for i in range(n)] + [(None, 0), ("", 1)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int"))
    assert sorted(map(tuple, got.collect())) == plain(WORDS)


def test_words_of_texts_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "L'Été, ÀB×c d2E ×"), (None, "ONE one"), (3, None), (4, "")], "doc_id long, text string")
    # Only A to Z are lowered; the multiplication sign lies in the Latin-1 letter block.
    assert sorted((r.doc_id or 0, r.word) for r in spelling.word_runs(docs).collect()) == sorted(
        [(1, "l"), (1, "Été"), (1, "Àb×c"), (1, "d"), (1, "e"), (1, "×"), (0, "one"), (0, "one")])
    assert spelling.spelling_variants(spelling.word_runs(docs.where("doc_id > 9"))).count() == 0
