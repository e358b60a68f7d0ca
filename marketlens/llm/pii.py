"""Surrogates for personal data and secrets, in DataFrame expressions only.

Every detected entity is replaced by an invented one of the same type and
format. A surrogate depends on a secret key and the entity's normal form
alone, so one person, number or address keeps one surrogate across all
documents, however it is spelled. A check over all distinct entities finds
surrogates that collide with each other or with a real value and draws those
again.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import given_names
from marketlens.llm.storage import Scratch

# Invented first names by script and gender; those of either gender stand for given names that no list has.
NAMES = {
    ("latin", "any"): ["Alex", "Andy", "Charlie", "Chris", "Dominique", "Jamie", "Jules", "Kim", "Luca", "Maxime", "Noa",
                       "Robin", "Sam", "Sascha", "Toni", "Yael"],
    ("cyrillic", "any"): ["Валя", "Женя", "Саша", "Шура"],
    ("latin", "f"): ["Alice", "Carla", "Clara", "Elena", "Emily", "Greta", "Helena", "Ingrid", "Julia", "Laura",
                     "Lucia", "Maria", "Martha", "Nadia", "Sofia", "Teresa"],
    ("latin", "m"): ["Albert", "Carlos", "Daniel", "Edward", "Felix", "Georg", "Henry", "James", "Javier", "Julien",
                     "Lukas", "Martin", "Oscar", "Robert", "Thomas", "Victor"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Татьяна"],
    ("cyrillic", "m"): ["Андрей", "Борис", "Виктор", "Дмитрий", "Иван", "Максим", "Олег", "Сергей"],
}
TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "г-жа", "Mr", "Herr", "Monsieur",
          "Señor", "Sr", "господин", "г-н", "Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor"]
# Beginnings and endings of invented surnames.
SURNAMES = {"latin": (["Al", "Bar", "Cor", "Dal", "El", "Fen", "Gar", "Hal", "Kel", "Lor", "Mar", "Nor", "Pel", "Ros",
                       "Tal", "Ver"], ["ba", "de", "ki", "la", "mo", "ni", "ro", "sa"],
                      ["dale", "field", "ford", "land", "man", "mond", "ton", "well"]),
            "cyrillic": (["Бел", "Вол", "Гор", "Дан", "Зар", "Кор", "Лаз", "Мир"], ["а", "е", "и", "о"],
                         ["нов", "ров", "лев", "син"])}

_TITLE = rf"(?:(?:{'|'.join(TITLES)})\.?\x20)"
_TITLES = rf"{_TITLE}{{1,8}}"  # a bound keeps the matcher's stack flat
_FAMILY = r"(?:[OD]['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*+"
# The label may end a longer word (accessToken) and go on with further ones (SECRET_KEY, secret_access_key).
_SECRET_LABEL = (r"(?i:token|passw(?:or)?d|passphrase|pwd|secret|(?:api|access|private)[_-]?key)"
                 r"(?:[_.-]?[A-Z0-9][A-Za-z0-9]*+|[_.-][a-z0-9]++|s|key){0,8}+"
                 r"\\?[\"']?[\x20\t]{0,3}(?:=>|:=|[=:])[\x20\t]{0,3}\\?[\"']?")
# Eight characters or more, up to the last that is no backslash; possessive, so that it may be of any length.
_SECRET = r"(?=[^\s\"']{7}\\*+[^\s\"'\\])(?:\\*+[^\s\"'\\]++)++"
_KEY_ID = r"(?:AKIA|ASIA)[0-9A-Z]{16}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IP = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IBAN = r"[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}"
_INITIALS = r"(?:\p{Lu}\.\x20){0,2}"
_PARTICLES = r"(?:(?:van|von|de|der|den|di|da|del|la)\x20){0,3}"


class People(NamedTuple):
    """Patterns of all entities, names included, and of the given names that women and men have."""
    entity: str
    women: str
    men: str


def _any_of(words: Iterable[str]) -> str:
    """A pattern for any of the words that takes time by a word's length, not by how many there are."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def written(node: dict) -> str:
        further = [re.escape(letter) + written(rest) for letter, rest in node.items() if letter]
        return f"(?:{'|'.join(further)}){'?' * ('' in node)}" if further else ""

    return written(tree) or "(?!)"


def people(women: Iterable[str] = given_names.WOMEN, men: Iterable[str] = given_names.MEN) -> People:
    """What finds people by these given names, beside titles.

    The names become part of the query plan, which Spark broadcasts: about 10
    bytes a name. They are meant to be up to 100,000.
    """
    women, men = {w for w in women if w}, {m for m in men if m}
    name = (rf"(?:{_TITLES}(?:\p{{Lu}}\p{{L}}+\x20)?|(?:{_any_of(sorted(women | men))}[\x20-]){{1,3}})"
            rf"{_INITIALS}{_PARTICLES}{_FAMILY}")
    return People("|".join([
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
        rf"(?=[\p{{Lu}}г])(?<![\p{{L}}\p{{N}}])(?:{name}|{_KEY_ID}(?![\p{{L}}\p{{N}}])|{_IBAN}(?![\p{{L}}\p{{N}}]))",
        rf"(?=[tpsaTPSA]){_SECRET_LABEL}{_SECRET}",
        r"(?=\d)(?<![\p{L}\p{N}.])(?:" + rf"{_IP}(?!\.?\d)"
        r"|\d(?:[\x20-]?\d){12,18}(?![\p{L}\p{N}])|\d{3}-\d{2}-\d{4}(?!\d)|\d{3}[\x20.-]\d{3}[\x20.-]\d{4}(?!\d))",
        r"(?=[+(])(?<!\d)(?:\+\d{1,3}(?:[\x20.-]?\(?\d{2,4}\)?){2,5}(?!\d)|\(\d{3}\)\x20?\d{3}[\x20.-]\d{4}(?!\d))",
    ]), _any_of(sorted(women)), _any_of(sorted(men)))


# Digits at a phone number's end that tell one subscriber from another; those before are its country.
_SUBSCRIBER = 10
_SPACED = 64
_FORMATTED = 8  # attempts that keep the number of digits


def _kind(entity: Column) -> Column:
    return (F.when(entity.rlike(rf"^{_SECRET_LABEL}|^{_KEY_ID}$"), "secret").when(entity.contains("@"), "email")
            .when(entity.rlike(rf"^{_IP}$"), "address").when(entity.rlike(rf"^{_IBAN}$"), "account")
            .when(entity.rlike(r"^\p{L}"), "name").when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "person number")
            .when(entity.rlike(r"^\d(?:[\x20-]?\d){12,18}$"), "card").otherwise("phone"))


def _normal(entity: Column, kind: Column) -> Column:
    """What all spellings of one entity share."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (F.when(kind == "secret", F.regexp_replace(entity, rf"^{_SECRET_LABEL}", ""))
            .when(kind == "email", F.lower(entity)).when(kind == "address", entity)
            .when(kind == "account", F.regexp_replace(entity, " ", ""))
            .when(kind == "name", F.regexp_replace(entity, rf"^{_TITLES}|(?<=\x20)\p{{Lu}}\.\x20", ""))
            .when(kind == "phone", F.right(digits, F.lit(_SUBSCRIBER))).otherwise(digits))


def described(entities: Column) -> Column:
    """An array of entity texts as an array of ``(entity, kind, normal)``."""
    kinds = F.transform(entities, lambda e: F.struct(e.alias("entity"), _kind(e).alias("kind")))
    return F.transform(kinds, lambda e: F.struct(e["entity"], e["kind"],
                                                 _normal(e["entity"], e["kind"]).alias("normal")))


def _draws(state: Column) -> Callable[[Column | int, int], Column]:
    """``draw(i, n)``: the i-th number under n of the stream that ``state`` starts."""
    return lambda i, n: F.pmod(F.xxhash64(state, i if isinstance(i, Column) else F.lit(i)), F.lit(n))


def _pick(options: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), (number + 1).cast("int"))


def _redrawn(text: Column, draw: Callable, keep_before: Column | int = 1 << 20) -> Column:
    """The text with each ASCII letter and digit redrawn within its class.

    Places count from the end, over letters and digits only, so separators
    don't matter; those further than ``keep_before`` from the end stay. Texts
    over ``_SPACED`` characters, which no number has, are redrawn place by
    place, in a time that grows with their length only.
    """
    def one(here: Column, place: Column, letters: int) -> Column:
        return (F.when(here.rlike("[0-9]"), draw(place, 10).cast("string"))
                .when(here.rlike("[a-z]"), F.char(97 + draw(place, letters)))
                .when(here.rlike("[A-Z]"), F.char(65 + draw(place, 26))).otherwise(here))

    def spaced(letters: int) -> Column:
        def at(i: Column) -> Column:
            here, place = F.substr(text, i, F.lit(1)), F.length(F.regexp_replace(F.substr(text, i), "[^0-9A-Za-z]", ""))
            return F.when(place > keep_before, here).otherwise(one(here, place, letters))
        return F.transform(F.sequence(F.lit(1), F.length(text)), at)

    def redrawn(letters: int) -> Column:
        return F.when(F.length(text) <= _SPACED, spaced(letters)).otherwise(
            F.transform(F.split(text, ""), lambda here, i: one(here, i, letters)))

    return F.array_join(F.when(text.rlike("^[0-9a-f]+$"), redrawn(6)).otherwise(redrawn(26)), "")


def _name(e: Column, named: People) -> Column:
    """An invented name with the title of ``e``; its surname depends on the surname alone.

    A given name that isn't known as a woman's or a man's gets one of either
    gender, which suits any title and is the same without one.
    """
    draw, family_draw = _draws(e["state"]), _draws(e["family_state"])
    female, male = (e["normal"].rlike(rf"^{names}[\x20-]") for names in (named.women, named.men))

    def written(script: str) -> Column:
        # Every further attempt has more names to draw from.
        def given_by(gender: str) -> Column:
            names = NAMES[script, gender]
            return F.array_join(F.transform(F.sequence(F.lit(0), e["attempt"]),
                                            lambda i: _pick(names, draw(i, len(names)))), "-")

        given = F.when(female & ~male, given_by("f")).when(male & ~female, given_by("m")).otherwise(given_by("any"))
        start, middle, end = SURNAMES[script]
        family = F.concat(
            _pick(start, family_draw(-1, len(start))),
            F.array_join(F.transform(F.sequence(F.lit(0), e["family_attempt"] + 1),
                                     lambda i: _pick(middle, family_draw(i, len(middle)))), ""),
            _pick(end, family_draw(-2, len(end))))
        if script == "cyrillic":
            family = F.concat(family, F.when(e["family"].rlike("(?:[вн]|ка)а$|ая$"), "а").otherwise(""))
        return F.when(e["normal"].contains(" "), F.concat(given, F.lit(" "), family)).otherwise(family)

    return F.concat(F.regexp_extract(e["entity"], rf"^{_TITLES}", 0),
                    F.when(e["normal"].rlike(r"\p{IsCyrillic}"), written("cyrillic")).otherwise(written("latin")))


def _family(kind: Column, normal: Column) -> Column:
    return F.when(kind == "name", F.regexp_extract(normal, rf"{_FAMILY}$", 0)).otherwise(normal)


def surrogates(entities: Column, key: str, named: People, attempt: Callable[[Column, Column], Column]) -> Column:
    """An invented entity of the same kind and format for each of ``described`` entities.

    ``attempt`` gives the number of the draw for a kind and normal form.
    """
    def state(kind: Column, normal: Column, count: Column) -> Column:
        return F.sha2(F.concat_ws("\x00", F.lit(key), kind, normal, count.cast("string")), 256)

    def counted(e: Column) -> Column:
        family = _family(e["kind"], e["normal"])
        return F.struct(e["entity"], e["kind"], e["normal"], family.alias("family"),
                        attempt(e["kind"], e["normal"]).alias("attempt"), attempt(e["kind"], family).alias("family_attempt"))

    def keyed(e: Column) -> Column:
        return F.struct(e["entity"], e["kind"], e["normal"], e["family"], e["attempt"], e["family_attempt"],
                        state(e["kind"], e["normal"], e["attempt"]).alias("state"),
                        state(e["kind"], e["family"], e["family_attempt"]).alias("family_state"))

    def invented(e: Column) -> Column:
        entity, kind, normal, draw = e["entity"], e["kind"], e["normal"], _draws(e["state"])
        # Redrawn ones get longer, so there is always room; digits keep their format for the first attempts.
        longer = F.substr(e["state"], F.lit(1), 6 * e["attempt"])
        digits = F.substr(F.translate(e["state"], "abcdef", "012345"), F.lit(1), F.greatest(e["attempt"] - _FORMATTED, F.lit(0)))
        user = F.regexp_replace(F.substring_index(normal, "@", 1), r"[^\x00-\x7f]", "x")
        domain = F.sha2(F.concat_ws("\x00", F.lit(key), F.substring_index(normal, "@", -1)), 256)
        mail = F.concat(_redrawn(user, draw), longer, F.lit("@m"), F.substr(domain, F.lit(1), F.lit(6)),
                        F.lit(".example.org"))
        label = F.regexp_extract(entity, rf"^{_SECRET_LABEL}", 0)
        fixed = F.when(kind == "phone", _SUBSCRIBER).otherwise(1 << 20)
        address = F.concat_ws(".", *[(draw(i, 254) + 1).cast("string") for i in range(4)])
        return (F.when(kind == "email", mail).when(kind == "name", _name(e, named))
                .when(kind == "secret", F.concat(label, _redrawn(normal, draw), longer))
                .otherwise(F.concat(F.when(kind == "address", address).otherwise(_redrawn(entity, draw, fixed)), digits)))

    return F.transform(F.transform(F.transform(entities, counted), keyed), invented)


def _drawn_apart(entities: Column) -> Column:
    """``described`` entities, and beside each full name its surname, which is drawn for itself."""
    all_ = described(entities)
    full = F.filter(all_, lambda e: (e["kind"] == "name") & e["normal"].contains(" "))
    return F.concat(all_, F.transform(full, lambda e: F.struct(
        _family(e["kind"], e["normal"]).alias("entity"), e["kind"], _family(e["kind"], e["normal"]).alias("normal"))))


def _redraws(entities: DataFrame, key: str, named: People, scratch: Scratch) -> DataFrame:
    """``(kind, normal, attempt)`` of the entities whose first surrogate is not theirs alone."""
    full = (F.col("kind") == "name") & F.col("normal").contains(" ")

    def drawn(frame: DataFrame) -> DataFrame:
        one = F.array(F.struct("entity", "kind", "normal"))
        new = F.element_at(described(surrogates(one, key, named, lambda *_: F.col("attempt"))), 1)["normal"]
        # Surnames differ already, so a given name has to differ only from others with the same surname.
        given = F.concat_ws(" ", F.substring_index(new, " ", 1), _family(F.col("kind"), F.col("normal")))
        return frame.withColumn("given", F.when(full, given).otherwise(new))

    known = entities.groupBy("kind", "normal").agg(F.min("entity").alias("entity")).withColumn("attempt", F.lit(0))
    known = scratch.keep(drawn(known), "entities-0")
    for step in count(1):
        shared = known.groupBy("kind", "given").agg(F.count(F.lit(1)).alias("n"), F.min("normal").alias("holder"))
        real = known.where(~full).select("kind", F.col("normal").alias("given"), F.lit(True).alias("real"))
        clash = known.join(shared.where("n > 1"), ["kind", "given"], "left").join(real, ["kind", "given"], "left")
        again = F.coalesce(F.col("real") | (F.col("normal") != F.col("holder")), F.lit(False))
        clashing = scratch.keep(clash.where(again).select("kind", "normal", "entity", "attempt"), f"clashing-{step}")
        if clashing.isEmpty():
            break
        moved = drawn(clashing.withColumn("attempt", F.col("attempt") + 1))
        known = scratch.keep(known.join(clashing, ["kind", "normal"], "left_anti").unionByName(moved),
                             f"entities-{step}")
    return known.where("attempt > 0").select("kind", "normal", "attempt")


def _with_entities(texts: DataFrame, entity: str) -> DataFrame:
    """Add the ``entities`` of ``text`` and the ``pieces`` around them, one more than entities.

    Whoever is named in a text is also found where the surname, or the full
    name without its title, stands alone in it.
    """
    # Spark never copies an expression with a random part into later ones, so each text is searched once.
    once = F.when(F.rand() >= 0, F.col("text"))
    first = texts.withColumn("first", F.regexp_extract_all(once, F.lit(entity), F.lit(0)))
    names = F.filter(described(F.col("first")), lambda e: e["kind"] == "name")
    forms = F.flatten(F.transform(names, lambda e: F.array(
        F.regexp_replace(e["entity"], rf"^{_TITLES}", ""), _family(e["kind"], e["normal"]))))
    known = F.array_join(F.transform(F.sort_array(F.array_distinct(forms), asc=False),
                                     lambda form: F.replace(form, F.lit("."), F.lit(r"\."))), "|")
    around = F.slice(F.regexp_extract_all("text", F.lit(rf"(?s)(.*?)(?:{entity}|\z)"), F.lit(1)), 1, F.size("first") + 1)
    found = first.withColumns({
        "known": F.when(F.size(forms) > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), known, F.lit(r")(?![\p{L}\p{N}])"))),
        "around": F.when(F.size("first") > 0, around)})
    again = F.transform("around", lambda piece: F.regexp_extract_all(piece, F.col("known"), F.lit(0)))
    entities = F.flatten(F.zip_with(again, "first", lambda more, e: F.when(e.isNull(), more).otherwise(
        F.concat(more, F.array(e)))))
    pieces = F.flatten(F.transform("around", lambda piece: F.split(piece, F.col("known"), -1)))
    return found.select(*texts.columns, F.when(F.col("known").isNull(), F.col("first")).otherwise(entities).alias("entities"),
                        F.when(F.col("known").isNull(), F.col("around")).otherwise(pieces).alias("pieces"))


def with_surrogates(docs: DataFrame, scratch: Scratch, *, key: str, id_col: str = "doc_id", text_col: str = "text",
                    named: People | None = None) -> DataFrame:
    """The same rows with every entity in ``text_col`` replaced, plus ``n_replaced``, which replaces a column of that name.

    ``named`` are the given names that people are found by, from :func:`people`.
    Null and empty texts stay as they are with 0 replacements; repeated rows
    are treated alike. Distinct entities get distinct surrogates. Only the
    rare entities whose surrogate had to be drawn again need a join by id;
    text is not shuffled otherwise.
    """
    named = named or people()
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = _with_entities(packed, named.entity)
    spots = found.select("id", F.explode(_drawn_apart(F.col("entities"))).alias("e")).select("id", "e.*")
    redraws = scratch.keep(_redraws(spots, key, named, scratch), "redraws")
    if redraws.isEmpty():
        found = found.withColumn("again", F.lit(None).cast("map<string,int>"))
    else:
        per_row = spots.join(redraws, ["kind", "normal"]).groupBy(F.col("id").alias("spot")).agg(F.map_from_entries(
            F.collect_set(F.struct(F.concat_ws("/", "kind", "normal"), "attempt"))).alias("again"))
        found = found.join(per_row, found["id"].eqNullSafe(per_row["spot"]), "left")
    new = surrogates(described(F.col("entities")), key, named, lambda kind, normal: F.coalesce(
        F.col("again")[F.concat_ws("/", kind, normal)], F.lit(0)))
    rebuilt = F.array_join(F.zip_with("pieces", new, lambda piece, given: F.concat(piece, F.coalesce(given, F.lit("")))), "")
    n_replaced = F.greatest(F.size("entities"), F.lit(0)).cast("long")
    changed = found.select("row", n_replaced.alias("n_replaced"),
                           F.when(F.size("entities") > 0, rebuilt).otherwise(F.col("text")).alias("text"))
    return changed.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns
                            if c != "n_replaced"], "n_replaced")


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_surrogates(docs, Scratch(spark, "pii"), key=session_key(spark), named=session_people(spark))


def session_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on, from ``spark.marketlens.pii.key``; if unset, one is drawn for the session."""
    setting = "spark.marketlens.pii.key"
    if not spark.conf.get(setting, ""):
        spark.conf.set(setting, secrets.token_hex(32))
    return spark.conf.get(setting)


def session_people(spark: SparkSession) -> People:
    """Given names from the Parquet table ``(name, gender)`` at ``spark.marketlens.pii.names``, else the frequent ones.

    Women have gender ``f``, and names without a gender are those of either.
    """
    path = spark.conf.get("spark.marketlens.pii.names", "")
    if not path:
        return people()
    rows = spark.read.parquet(path).select("name", "gender").collect()
    return people([r["name"] for r in rows if r["gender"] in ("f", None)], [r["name"] for r in rows if r["gender"] != "f"])
