"""Find and mask credentials in documents.

Any long run of letters and digits is a candidate, and so is whatever is assigned to a word such
as "password". A random forest, trained from labelled findings, then removes the false ones:
checksums, numbers, identifiers, long words, variables and placeholders. It looks
at the candidate's length and character transitions, how much of it dictionary words cover, the
path and the words before it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossbar.llm.hashed_text import text_slices
from crossbar.llm.random_forest import RandomForest, fit_forest

SHORTEST = 16
_TOKEN = np.zeros(256, dtype=bool)
_TOKEN[[ord(c) for c in string.ascii_letters + string.digits + "+/_-"]] = True
_DIGIT = np.zeros(256, dtype=np.int64)
_DIGIT[48:58] = 1
_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1
_CONTEXT = 48

#: Words that announce a credential.
CREDENTIAL_WORDS = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "access_key", "auth", "bearer", "credential", "private_key")
#: Words that announce other long values.
OTHER_WORDS = ("commit", "sha", "sha1", "sha256", "md5", "hash", "checksum", "digest", "uuid", "guid", "etag", "revision", "card", "phone", "isbn", "id", "order", "href", "src", "http", "https")
#: Openings that providers give to their keys.
KEY_OPENINGS = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-", "AIza", "npm_", "hf_")
#: Words that long identifiers and placeholders are made of.
DICTIONARY = (
    "account action address after application article before button change client comment config container content context "
    "control create current data default delete description display document element error event example example1 field file filter "
    "first format function handler header hello image index information input insert internal international item last length list "
    "load local manager message method model module name number object option order output page password placeholder please "
    "position process product project property public query read record request response result sample search select server "
    "service session setting simple source start state status string style system table template test text this time title "
    "type update upload user value version view water window with world write your changeme redacted dummy foobar"
).split()
_DICTIONARY = re.compile("|".join(sorted({w for w in DICTIONARY if len(w) > 3}, key=len, reverse=True)))
_BEFORE = re.compile(r"[A-Za-z_0-9]+")
#: What stands where a value would, but is none.
NO_VALUES = (
    "none null nil true false undefined required optional hidden empty missing invalid str string int bytes bool any object "
    "pass passphrase key value input env getpass is the a an and not must"
).split()
_ASSIGNED = re.compile(rf"""(?:{"|".join(CREDENTIAL_WORDS)})["'`]?\]?[ \t]*(?::[ \t]*[a-z_][\w.\[\]]*[ \t]*=|=>|:=|==?|:)[ \t]*""".encode())
_VALUE = re.compile(rb"""(["'`])((?:\\.|(?!\1)[^\\\n])+)\1|(\S+)""")
_IN_QUERY = re.compile(rb"[?&][\w.-]*$")
_EXPRESSION = re.compile(r"[$%]?[({\[<].*|[$%][A-Za-z_]+|&?[A-Za-z_]\w*(?:(?:\.|->|::)\w+)*[(\[].*|[A-Za-z_]\w*(?:(?:\.|->|::)[A-Za-z_]\w*)+", re.DOTALL)
_HEX, _VOWELS = frozenset("0123456789abcdefABCDEF"), frozenset("aeiouAEIOU")
FEATURES = (
    "length", "digits", "upper", "lower", "hex_only", "digits_only", "distinct", "kind_changes", "vowels", "vowel_changes",
    "dictionary", "separators", "known_opening", "credential_word", "other_word", "assigned", "quoted", "path_test", "path_config", "in_address",
    "expression", "no_value", "spaces",
)


def finding_features(value: str, before: str, after: str, path: str) -> list[float]:
    """The numbers the forest decides by, in the order of ``FEATURES``."""
    n = len(value)
    kinds = ["9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    letters = [c for c in value if c.isalpha()]
    sounds = [c in _VOWELS for c in letters]
    near = [w.lower() for w in _BEFORE.findall(before)[-3:]]
    close = before.rstrip(" \t\"'`")
    covered = sum(len(m) for m in _DICTIONARY.findall(value.lower()))
    return [
        n,
        kinds.count("9") / n,
        kinds.count("A") / n,
        kinds.count("a") / n,
        _HEX.issuperset(value),
        value.isdigit(),
        len(set(value)) / min(n, 36),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        sum(sounds) / max(1, len(letters)),
        sum(a != b for a, b in zip(sounds, sounds[1:], strict=False)) / max(1, len(letters)),
        covered / n,
        kinds.count("-") / n,
        value.startswith(KEY_OPENINGS),
        any(w.endswith(CREDENTIAL_WORDS) for w in near),
        any(w in OTHER_WORDS for w in near),
        close.endswith(("=", ":", ":=", "=>")),
        before.endswith(('"', "'", "`")) and after[:1] in ('"', "'", "`"),
        any(w in path.lower() for w in ("test", "example", "mock", "fixture", "lock")),
        any(w in path.lower() for w in (".env", "config", "secret", "credential", ".pem", "settings")),
        before.endswith(("/", "@", ".", "?", "&", "%")) or after.startswith(("@", ".")) or "://" in before[-40:],
        _EXPRESSION.fullmatch(value) is not None,
        value.lower() in NO_VALUES or value.lower().endswith(CREDENTIAL_WORDS),
        value.count(" ") / n,
    ]


def labelled_findings(n: int = 4000, seed: int = 11) -> list[tuple[str, str, str, str, int]]:
    """Labelled findings to train from when a team has none of its own: value, text before and after, path, label.

    All values are random; none was ever a credential.
    """
    random = np.random.default_rng(seed)

    def of(alphabet: str, low: int, high: int | None = None) -> str:
        return "".join(random.choice(list(alphabet), random.integers(low, (high or low) + 1)))

    def pick(*options: str) -> str:
        return str(random.choice(options))

    def word(low: int = 2, high: int = 9) -> str:
        return "".join(of("bcdfghlmnprstvw", 1) + of("aeiou", 1, 2) for _ in range(random.integers(low, high)))[: int(random.integers(3, 24))]

    upper, lower, digits = string.ascii_uppercase, string.ascii_lowercase, string.digits
    every, hexadecimal = upper + lower + digits, digits + "abcdef"

    def prose() -> str:
        return f"{word()} {word()} {pick('', '', ', ')}"

    def assign(names: tuple[str, ...]) -> str:
        return prose() + pick(*names) + pick("=", " = ", ": ", " := ", '="', ' = "', ": '", " ")

    def given(*signs: str) -> str:
        return prose() + pick("", "", "db_", "user_", "DB_") + pick(*CREDENTIAL_WORDS, "password", "password", "Password", "PASSWORD") + pick(*signs)

    def chosen() -> str:
        """A password as people choose them: a word with some letters replaced, digits and marks."""
        changed = word(3, 6)[:12].translate({ord(a): b for a, b in zip("oieas", "013@$", strict=True) if random.random() < 0.4})
        return pick(changed, changed.title()) + of(digits, 1, 4) + pick("", "", "x", "!", "@", "#", "?", "!!")

    bare, quoted = ("=", " = ", ": ", ":", " := "), ('="', ' = "', ": '", '": "', "='", " => '")

    secrets: list[Callable[[], tuple[str, str]]] = [
        lambda: (pick("AKIA", "ASIA") + of(upper + "234567", 16), pick(prose(), assign(("aws_access_key_id", "key", "id")))),
        lambda: (pick("ghp_", "gho_", "npm_", "hf_") + of(every, 34, 38), pick(prose(), assign(("token", "auth")))),
        lambda: (pick("sk_live_", "sk-", "xoxb-", "AIza") + of(every, 24, 48), pick(prose(), assign(("key", "api_key")))),
        lambda: (of(hexadecimal, 16, 64), assign(CREDENTIAL_WORDS)),
        lambda: (of(every + "+/", 16, 64), assign(CREDENTIAL_WORDS)),
        lambda: (chosen(), given(*bare, *quoted)),
        lambda: (of(every + "!@#$%^&*?.-_+", 8, 24), given(*bare, *quoted)),
        lambda: (of(hexadecimal, 8, 24), given(*bare, *quoted)),
        lambda: (pick(word(3, 6), of(digits, 6, 10), " ".join(word(2, 4) for _ in range(4))), given(*quoted)),
    ]
    others: list[Callable[[], tuple[str, str]]] = [
        lambda: (of(hexadecimal, 32, 64), pick(assign(OTHER_WORDS), prose(), "")),
        lambda: ("-".join(of(hexadecimal, k) for k in (8, 4, 4, 4, 12)), pick(prose(), assign(("id", "uuid")))),
        lambda: (of(digits, 16, 22), pick(prose(), assign(("card", "order", "phone")))),
        lambda: ((word(6, 12) + word(6, 12) + word(4, 9) + "abcdefghijklmnop")[: int(random.integers(16, 40))].upper(), prose()),
        lambda: (word(6, 9).title() + word(6, 9).title() + word(6, 9).title() + of(digits, 1, 3) + "Handler", prose()),
        lambda: ("_".join(random.choice(DICTIONARY, 4)) + of(digits, 1, 2), pick(prose(), assign(("name", "password", "token")))),
        lambda: ("-".join(random.choice(DICTIONARY, 4)) + "-" + of(digits, 2, 6), "https://" + word() + ".example/"),
        lambda: (pick("x", "X", "0", "*a", "1") * 20, assign(CREDENTIAL_WORDS)),
        lambda: (of(every + "+/", 40, 200), pick("data:image/png;base64,", "integrity=sha256-")),
        lambda: ("/".join(word() for _ in range(5)) + of(digits, 1, 4) + "/index-page", pick("/", prose())),
        lambda: (pick("self.", "args.", "os.environ.", "process.env.", "config.", "get_", "$", "%") + word() + pick("", "", "()", "(", "[0]"), given(*bare)),
        lambda: (pick("${%s}", "<%s>", "{{ %s }}", "{%s}", "%%(%s)s", "[%s]", "$%s") % pick(word(), word().upper(), "password"), given(*bare, *quoted)),
        lambda: (pick(*NO_VALUES, *CREDENTIAL_WORDS, "new_password", "None", "True", "String"), given(*bare, *quoted)),
        lambda: (pick(word(), word().title(), of(digits, 1, 4), "{", "[", "(", "-", "|"), given(": ", ":", " = ")),
        lambda: (pick("Please ", "Your ", "Enter ", "The ") + " ".join(random.choice([*DICTIONARY, "your", "the", "must", "be"], random.integers(2, 7))) + pick("", ".", "!"), given(*quoted)),
        lambda: (pick("*", "x", ".", "-", "X", "?") * int(random.integers(3, 13)), given(*bare, *quoted)),
        lambda: (pick("your", "my", "example", "changeme", "placeholder", "dummy", "test") + pick("", "-", "_") + pick("password", "token", "secret", "value", "here"), given(*bare, *quoted)),
        lambda: (f"https://{word()}.example/{word()}", given(*bare, *quoted)),
    ]
    rows = []
    for i in range(n):
        label = i % 2
        source = secrets if label else others
        value, before = source[i // 2 % len(source)]()
        after = before[-1] if before[-1:] in ('"', "'") else pick(" ", "\n", ",", "")
        rows.append((value, before, after, pick("", "", "src/main.py", "config/settings.yml", ".env", "tests/test_a.py", "README.md"), label))
    return rows


@dataclass
class SecretModel:
    forest: RandomForest

    def probabilities(self, findings: list[tuple[str, str, str, str]]) -> np.ndarray:
        if not findings:
            return np.zeros(0)
        return self.forest.predict(np.array([finding_features(*f) for f in findings], dtype=float))


def train_secret_model(findings: list[tuple[str, str, str, str, int]] | None = None) -> SecretModel:
    """Train from labelled findings (value, text before, text after, path, label)."""
    findings = labelled_findings() if findings is None else findings
    rows = np.array([finding_features(*f[:4]) for f in findings], dtype=float)
    return SecretModel(fit_forest(rows, np.array([f[4] for f in findings])))


def _assigned(raw: bytes, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where the values stand that are assigned to credential words, of any length and with any characters.

    A value in quotes ends with them, another one at white space or, in an address, at the next parameter.
    """
    for name in _ASSIGNED.finditer(raw.lower()):
        high = int(bounds[np.searchsorted(bounds, name.start(), side="right")])
        value = _VALUE.match(raw, name.end(), high) if name.end() < high else None
        if value and value[2]:
            yield value.span(2)
        elif value:
            text = value[3]
            if _IN_QUERY.search(raw, max(0, name.start() - _CONTEXT), name.start()):
                text = re.split(rb"[&#]", text)[0]
            text = text.rstrip(b""",;.)]}>"'`""")
            if text:
                yield value.start(), value.start() + len(text)


def _candidates(texts: pa.Array, paths: pa.Array | None) -> Iterator[tuple[int, int, int, tuple[str, str, str, str]]]:
    """Every candidate of every row, in order: row, byte positions in the row's text, and what the forest looks at.

    A value assigned to a credential word comes before the runs inside it.
    """
    for first, last, data, bounds in text_slices(texts):
        inside = _TOKEN[data]
        edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
        cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
        starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), cuts]))
        ends = np.sort(np.concatenate([np.flatnonzero(edge == -1), cuts]))
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        upper = np.concatenate([[0], np.cumsum(_UPPER[data])])
        mixed = (digits[ends] > digits[starts]) | (upper[ends] - upper[starts] > 1)
        starts, ends = starts[mixed], ends[mixed]
        raw = data.tobytes()
        spans = {*zip(starts.tolist(), ends.tolist(), strict=True), *_assigned(raw, bounds)}
        for start, end in sorted(spans, key=lambda x: (x[0], -x[1])):
            row = int(np.searchsorted(bounds, start, side="right")) - 1
            low, high = int(bounds[row]), int(bounds[row + 1])
            before = raw[max(low, start - _CONTEXT) : start].decode("utf-8", "ignore")
            after = raw[end : min(high, end + 4)].decode("utf-8", "ignore")
            path = (paths[first + row].as_py() or "") if paths is not None else ""
            yield first + row, start - low, end - low, (raw[start:end].decode(), before, after, path)


def _found(model: SecretModel, threshold: float, texts: pa.Array, paths: pa.Array | None) -> Iterator[tuple[int, int, int, str, float]]:
    candidates = list(_candidates(texts, paths))
    chances = model.probabilities([c[3] for c in candidates])
    latest = (-1, 0)
    for at in np.flatnonzero(chances >= threshold):
        row, start, end, (value, *_) = candidates[at]
        if (row, start) >= latest:
            yield row, start, end, value, float(chances[at])
            latest = (row, end)


def find_secrets(
    docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """One row per credential: ``doc_id``, ``start`` and ``end`` in characters, ``opening`` and ``probability``.

    ``opening`` holds the first four characters, which tell the kind of key; the rest is not repeated,
    and nothing of values under 16 characters, of which four would give away too much.
    Null and empty texts have none; repeated rows each give their own findings.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")]
    rows = docs.select(*columns, *([F.col(path_col).cast("string").alias("path")] if path_col else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column(1), batch.column(0)
            found = []
            for row, start, end, value, chance in _found(shared.value, threshold, texts, batch.column(2) if path_col else None):
                begin = len(texts[row].as_py().encode()[:start].decode())
                found.append((ids[row].as_py(), begin, begin + len(value), value[:4] if len(value) >= SHORTEST else "", chance))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64())
            names = ["doc_id", "start", "end", "opening", "probability"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return rows.mapInArrow(run, "doc_id long, start long, end long, opening string, probability double")


def mask_secrets(docs: DataFrame, model: SecretModel, text_col: str = "text", threshold: float = 0.5, mask: str = "[SECRET]") -> DataFrame:
    """Replace every credential in ``text_col`` by ``mask``. Rows, other columns and other text stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            changed: dict[int, list[tuple[int, int]]] = {}
            for row, start, end, _, _ in _found(shared.value, threshold, texts, None):
                changed.setdefault(row, []).append((start, end))
            if changed:
                values = texts.to_pylist()
                for row, spans in changed.items():
                    raw, at, parts = values[row].encode(), 0, []
                    for start, end in spans:
                        parts += [raw[at:start], mask.encode()]
                        at = end
                    values[row] = b"".join([*parts, raw[at:]]).decode()
                texts = pa.array(values, texts.type)
            columns = list(batch.columns)
            columns[place] = texts
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, T.StructType(docs.schema.fields))
