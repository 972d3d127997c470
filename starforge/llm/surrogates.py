"""Replaces personal data by surrogates of the same type, with DataFrame functions only.

An entity always gets the same surrogate under the same key, wherever and
however it is written, so texts stay coherent. Digits stay digits and letters
stay letters, and a name gets one of the same gender and script. Family names
are replaced on their own, so a person keeps theirs with and without a title
or given name. Surrogates that meet each other or a real entity are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import store

# Given names by which a person is found without a title, in English, French, German and Spanish.
GIVEN = {
    "woman": """
        Abigail Adele Adriana Agnes Agnès Alejandra Alexandra Alice Alicia Amanda Amelia Amélie Amy Ana Andrea Angela Ángela Anita Anja
        Anke Ann Anna Anne Annette Antje Astrid Aurélie Barbara Bárbara Beatrice Béatrice Beatriz Bettina Betty Birgit Brigitte Camille
        Carla Carmen Carol Caroline Catherine Cécile Céline Chantal Charlotte Chloé Christiane Christina Christine Clara Claire Claudia
        Colette Concepción Corinne Cristina Daniela Deborah Delphine Denise Diana Dolores Donna Doris Dorothy Elena Élodie Elisabeth
        Élisabeth Elizabeth Elke Ella Ellen Emily Emma Erika Esther Eva Evelyn Florence Françoise Franziska Gabriela Gabriele Geneviève
        Gisela Gloria Greta Hannah Hannelore Heather Heike Helen Helena Helga Hélène Inés Ines Inge Ingrid Irene Isabel Isabella Isabelle
        Jacqueline Jana Jane Janet Jeanne Jennifer Jessica Joan Johanna Josefina Juana Judith Julia Julie Juliette Karen Karin Katharina
        Katherine Kathrin Katja Kimberly Kerstin Laura Lea Léa Lena Leonie Linda Lisa Lucía Lucia Lucie Luisa Madeleine Manon Manuela
        Margaret Margarita María Maria Marie Marina Marion Marlene Marta Martha Martina Martine Mary Mathilde Melanie Mercedes Mia
        Michelle Mónica Monica Monika Monique Nadine Nancy Natalia Nathalie Nicole Nina Nora Olivia Pamela Patricia Paula Pauline Petra
        Pilar Rachel Raquel Rebecca Renate Rita Rocío Rosa Rosario Ruth Sabine Samantha Sandra Sara Sarah Sharon Silke Silvia Simone
        Sofía Sofia Sophia Sophie Stefanie Stephanie Stéphanie Susan Susanne Sylvie Teresa Theresa Ulrike Ursula Ute Valérie Vanessa Vera
        Verónica Véronique Victoria Virginie Yolanda Yvonne Zoé""",
    "man": """
        Aaron Adam Adrian Adrián Alain Alan Albert Alberto Alejandro Alexander Alexandre Alfredo Alfonso Álvaro Andreas Andrés André Andrew
        Ángel Anthony Antoine Antonio Arnaud Arthur Benjamin Bernard Bernd Bernhard Björn Brian Bruno Carl Carlos Charles Christian
        Christoph Christophe Christopher Claude Clemens Daniel David Denis Dennis Didier Diego Dieter Dirk Dominik Dominique Donald
        Douglas Eduardo Edward Emil Emilio Emmanuel Enrique Eric Éric Erich Ernesto Étienne Fabian Felipe Felix Félix Fernando Florian
        Francisco Franck François Frank Frédéric Friedrich Fritz Gabriel Gary George Georg Georges Gérard Gerhard Gilles Gregory Guillaume
        Guillermo Günter Günther Gustavo Hans Harald Heinrich Heinz Helmut Henri Henry Herbert Hermann Holger Horst Hugo Ignacio Jack
        Jacques Jaime James Jan Javier Jason Jean Jeffrey Jens Jérôme Jesús Joachim Johann Johannes John Jonas Jonathan Jörg Jorge José
        Jose Joseph Joshua Juan Julien Julio Jürgen Karl Kenneth Kevin Klaus Kurt Larry Laurent Lars Leon Léon Louis Luc Lucas Luis Lukas
        Ludwig Manfred Manuel Marc Marcel Marco Marcos Mario Mark Markus Martin Mathieu Matthew Matthias Max Maximilian Michael Michel
        Miguel Moritz Nicholas Nicolas Niklas Norbert Olivier Oliver Oscar Óscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip
        Philipp Philippe Pierre Rafael Rainer Ralf Ramón Raúl Raymond Ricardo Richard Robert Roberto Roger Roland Ronald Rubén Rudolf
        Ryan Samuel Santiago Scott Sebastian Sébastien Sergio Simon Stefan Stephen Stéphane Steven Sven Thierry Thomas Timothy Tobias
        Tomás Ulrich Uwe Vicente Victor Víctor Vincent Walter Werner William Wolfgang Xavier Yann Yves""",
}


def _named(gender: str) -> str:
    """A known given name, further given names, initials and particles, and a family name."""
    return (r"(?<![\p{L}\p{N}_])(?=\p{Lu}\p{L}++[ -])(?:" + "|".join(GIVEN[gender].split()) + r")(?:-\p{Lu}\p{L}++)?"
            r"(?: \p{Lu}\.)*+(?: (?:von|van|der|den|zu|de|du|del|la|las|los|le|di|da))*+"
            r" \p{Lu}['’]?\p{L}++(?:-\p{Lu}\p{L}++)?(?: \p{Lu}\p{L}++)?")


TITLES = {"woman": r"(?:Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra|Госпожа)\.? ", "man": r"(?:Mr|Monsieur|Herr|Señor|Sr|Господин)\.? "}
_TITLE = "^(" + "|".join(TITLES.values()) + ")"

# National phone numbers: an area code with its leading zero and a number, pairs
# of digits, groups of nine digits, and ten digits with or without a leading one.
NATIONAL_PHONE = (r"(?<![\w.,-])(?<!\d )(?:0[1-9](?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4}|\d{8,9})"
                  r"|0[1-9]\d{1,3}(?: ?[/-] ?| )(?:\d{5,8}|\d{2,4}(?:[ -]\d{2,4}){1,3})"
                  r"|[6-9]\d{2}(?:[ -]\d{3}[ -](?!000)\d{3}|(?:[ -]\d{2}){3})|9\d[ -]\d{3}[ -]\d{2}[ -]\d{2}"
                  r"|(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4})(?!\w| \d)")

# What counts as an entity, in order of precedence. Possessive quantifiers
# keep the search linear in texts without blanks.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\w)",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)"
             r"|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)|(?<![\w-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])|" + NATIONAL_PHONE,
    **{gender: rf"\b{title}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?|{_named(gender)}" for gender, title in TITLES.items()},
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# Given names by gender and script; family names are built from the syllables.
NAMES = {
    ("woman", "latin"): "Anna Maria Clara Elena Julia Laura Nina Sofia Emma Alice Martha Vera Irene Lucia Rosa Helen",
    ("man", "latin"): "Martin Thomas Paul Victor Simon Daniel Oscar Felix Hugo Leon Robert Albert Bruno Emil Karl Peter",
    ("woman", "cyrillic"): "Анна Мария Елена Ольга Ирина Нина Вера Софья Дарья Юлия Лидия Алла Полина Раиса Инна Зоя",
    ("man", "cyrillic"): "Иван Пётр Павел Олег Игорь Андрей Борис Виктор Роман Сергей Антон Глеб Денис Егор Кирилл Лев",
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga ha ka ke la le lo ma me mo na ne no pa ra re ro sa se ta te to va ve",
    "cyrillic": "ба бе бо да де до фа фе га ха ка ке ла ле ло ма ме мо на не но па ра ре ро са се та те то ва ве",
}

# Draws after which names and addresses of free length get one more part, so that there are always enough of them.
DRAWS_PER_LENGTH = 4

# Draws after which numbers of a fixed format count as used up, which is reported as an error.
MOST_DRAWS = 200


def _kind(entity: Column) -> Column:
    return F.coalesce(*(F.when(entity.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()), F.lit("phone"))


def _name_parts(kind: Column, entity: Column) -> Column:
    """What a name consists of: the given name of a family, then each family name; small words and initials are left out.

    A given name is told apart by the family name beside it, so that different
    people of a family stay different.
    """
    words = F.filter(F.split(F.regexp_replace(entity, _TITLE, ""), " "), lambda w: w.rlike(r"^\p{Lu}['’\p{L}-]*\p{L}"))
    part = lambda kind, identity, family: F.struct(kind.alias("kind"), identity.alias("identity"), family.alias("family"))
    return F.transform(words, lambda w, i: F.when((i == 0) & (F.size(words) > 1), part(kind, w, F.get(words, F.lit(1))))
                       .otherwise(part(F.lit("family"), w, F.lit(""))))


def _parts(kind: Column, entity: Column) -> Column:
    """What is replaced on its own: ``kind``, ``identity``, which stays the same however it is written, and ``family``."""
    identity = (F.when(kind == "email", F.lower(entity)).when(kind == "iban", F.regexp_replace(entity, " ", ""))
                .when(kind == "address", entity).otherwise(F.regexp_replace(entity, "[^0-9]", "")))
    return F.when(kind.isin(*TITLES), _name_parts(kind, entity)).otherwise(
        F.array(F.struct(kind.alias("kind"), identity.alias("identity"), F.lit("").alias("family"))))


def _number(digest: Column, at: int, below: int) -> Column:
    """A number below ``below`` from seven digits of a hexadecimal digest."""
    return (F.conv(F.substring(digest, at, 7), 16, 10).cast("long") % below).cast("int")


def _spelled(text: Column, digest: Column) -> Column:
    """The text with every letter and digit exchanged for one of its kind; other characters stay."""
    def swap(c: Column, i: Column) -> Column:
        draw = F.conv(F.substring(F.sha2(F.concat_ws(":", digest, i), 256), 1, 7), 16, 10).cast("long")
        pick = lambda letters: F.substring(F.lit(letters), (draw % len(letters) + 1).cast("int"), F.lit(1))
        return (F.when(c.rlike("[0-9]"), pick("0123456789")).when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz")).otherwise(c))
    return F.concat_ws("", F.transform(F.split(text, "(?!^)"), swap))


def _with_check_digit(digits: Column) -> Column:
    """The number with its last digit changed so that the card checksum holds."""
    places = F.split(F.reverse(digits), "(?!^)")
    def weigh(total: Column, place: Column) -> Column:
        digit = F.get(places, place).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits) - 1), F.lit(0), weigh)
    return F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), ((10 - total % 10) % 10).cast("string"))


def _draw(key: str) -> Column:
    """The surrogate identity for the columns ``kind``, ``identity``, ``family`` and ``draws``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "identity", "family", "draws"), 256)
    identity, kind = F.col("identity"), F.col("kind")
    longer = F.floor(F.col("draws") / DRAWS_PER_LENGTH).cast("int")
    script = F.when(identity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")

    def pick(choices: str, k: Column) -> Column:
        parts = choices.split()
        return F.get(F.array(*map(F.lit, parts)), _number(F.sha2(F.concat_ws(":", digest, k), 256), 1, len(parts)))

    given = F.coalesce(*(F.when((kind == gender) & (script == own), F.array_join(
        F.transform(F.sequence(F.lit(0), longer), lambda k: pick(names, k)), "-")) for (gender, own), names in NAMES.items()))
    family = F.coalesce(*(F.when(script == own, F.initcap(F.array_join(
        F.transform(F.sequence(F.lit(0), longer + 3), lambda k: pick(parts, k)), ""))) for own, parts in SYLLABLES.items()))
    ending = F.regexp_extract(identity, r"(\.[^.]+)$", 1)
    email = F.concat(F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(1), longer),
                     _spelled(F.substring(identity, F.lit(1), F.length(identity) - F.length(ending)), digest), ending)
    address = F.concat_ws(".", *((_number(digest, at, 254) + 1).cast("string") for at in (1, 9, 17, 25)))
    iban = F.concat(F.substring(identity, 1, 2), _spelled(F.substring(identity, F.lit(3), F.length(identity)), digest))
    return (F.when(kind == "email", email).when(kind == "address", address).when(kind == "family", family)
            .when(kind.isin(*TITLES), given).when(kind == "iban", iban).otherwise(_spelled(identity, digest)))


def _written(entity: Column, kind: Column, surrogates: Column) -> Column:
    """The surrogates of an entity's parts in its format: its title, its blanks and its signs."""
    surrogate = surrogates[0]
    places = F.transform(F.split(entity, "(?!^)"), lambda c, i: F.when(
        c.rlike("[0-9]") | ((kind == "iban") & c.rlike("[A-Z]")),
        F.substring(surrogate, F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), F.when(
            kind == "iban", F.lit("[^A-Z0-9]")).otherwise(F.lit("[^0-9]")), F.lit(""))), F.lit(1))).otherwise(c))
    return (F.when(kind.isin("email", "address"), surrogate)
            .when(kind.isin("woman", "man"), F.concat(F.regexp_extract(entity, _TITLE, 1), F.array_join(surrogates, " ")))
            .otherwise(F.concat_ws("", places)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct ``kind``, ``identity`` and ``family``.

    No two entities of a kind (and family, for given names) share a surrogate,
    and none is a real entity. Of entities that draw the same, the first in
    order keeps it and the others draw again, until nothing meets.
    """
    spark = entities.sparkSession
    real = store(entities.select("kind", "identity", "family").distinct(), spark, "entities")
    scope = ["kind", "family", "surrogate"]
    taken, open_ = None, real.withColumn("draws", F.lit(0))
    for _ in range(MOST_DRAWS):
        drawn = open_.withColumn("drawn", _draw(key))
        drawn = drawn.withColumn("surrogate", F.when((F.col("kind") == "card") & F.call_function("luhn_check", F.col("identity")),
                                                     _with_check_digit(F.col("drawn"))).otherwise(F.col("drawn"))).drop("drawn")
        first = drawn.groupBy(scope).agg(F.min("identity").alias("first"))
        used = real.select("kind", "family", F.col("identity").alias("surrogate"))
        if taken is not None:
            used = used.union(taken.select(scope))
        free = first.join(used, scope, "left_anti")
        judged = store(drawn.join(free, scope, "left"), spark, "drawn-surrogates")
        kept = judged.where("identity = first").select("kind", "identity", "family", "surrogate")
        taken = kept if taken is None else taken.union(kept)
        open_ = judged.where("first is null or identity <> first").select("kind", "identity", "family", (F.col("draws") + 1).alias("draws"))
        if open_.isEmpty():
            return taken
    raise RuntimeError(f"surrogates still meet after {MOST_DRAWS} draws")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with surrogates, and ``n_replaced`` for every row.

    A null text stays null, and a text without personal data is returned as it
    is. Columns other than ``doc_id`` and ``text`` are ignored; repeated rows
    and rows without a ``doc_id`` are replaced alike.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    found = F.regexp_extract_all("text", F.lit(f"({_ANY})"), F.lit(1))
    entities = (texts.select("doc_id", "mark", F.posexplode(found).alias("at", "entity")).distinct()
                .withColumn("type", _kind(F.col("entity"))))
    parts = store(entities.select("*", F.posexplode(_parts(F.col("type"), F.col("entity"))).alias("place", "part"))
                  .select("doc_id", "mark", "at", "entity", "type", "place", "part.*"), spark, "found-entities")
    written = (parts.join(surrogate_table(parts, key), ["kind", "identity", "family"])
               .groupBy("doc_id", "mark", "at", "entity", "type")
               .agg(F.array_sort(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias("surrogates"))
               .withColumn("written", _written(F.col("entity"), F.col("type"), F.col("surrogates")))
               .groupBy("doc_id", "mark").agg(F.array_sort(F.collect_list(F.struct("at", "written"))).alias("written")))
    # The parts of the text between the entities, each followed by the next surrogate.
    pieces = F.transform(F.split("text", _ANY), lambda part, i: F.concat(part, F.coalesce(F.get("written", i)["written"], F.lit(""))))
    same = texts["doc_id"].eqNullSafe(written["doc_id"]) & (texts["mark"] == written["mark"])
    return (texts.join(written, same, "left")
            .select(texts["doc_id"], F.when(F.col("written").isNull(), F.col("text")).otherwise(F.concat_ws("", pieces)).alias("text"),
                    F.coalesce(F.size("written"), F.lit(0)).alias("n_replaced")))
