"""Audience labels: parsing, validation and the three label tables.

A label file maps target-group texts to lists of audience category ids.  The
label load checks the file (unknown ids, repeated ids) before writing, then
replaces three tables: texts, categories and text-category links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.labels import parse_labels
from granary.operators.allocation import allocation_weight
from granary.operators.checks import check_unique
from granary.operators.row_ids import assign_row_ids

LABEL_SOURCE = "llm"
OTHERS_ID = -1000
# Catch-all audience member for texts with no known category ("Others").
OTHERS_NAME = "Остальные"

# The 38 audience categories as the label load defines them: id, name and
# description (Russian), in id order.
SEED_CATEGORIES = [
    (1, "Дети", "Дети дошкольного и младшего возраста, если не указан более конкретный статус."),
    (2, "Подростки", "Подростки и несовершеннолетние примерно 12–17 лет, если не указан более конкретный статус."),
    (3, "Школьники", "Учащиеся школ, лицеев, гимназий, кадетских корпусов и школьных классов."),
    (4, "Студенты", "Обучающиеся колледжей, техникумов, училищ, вузов и университетов."),
    (5, "Молодежь", "Молодые люди примерно 14–35 лет без более конкретного социального статуса."),
    (6, "Молодые специалисты", "Молодые специалисты, выпускники и начинающие профессионалы после получения образования."),
    (7, "Родители и семьи с детьми", "Родители, законные представители и семьи, воспитывающие детей."),
    (8, "Многодетные семьи", "Семьи, воспитывающие трех и более детей."),
    (9, "Семьи участников СВО", "Семьи военнослужащих, мобилизованных и участников специальной военной операции."),
    (10, "Дети-сироты и дети без попечения родителей", "Дети-сироты, дети без попечения родителей, воспитанники и выпускники детских домов."),
    (11, "Люди с инвалидностью и ОВЗ", "Люди с инвалидностью, ограниченными возможностями здоровья, ментальными, сенсорными, двигательными и иными нарушениями."),
    (12, "Пожилые люди", "Пенсионеры, граждане старшего возраста и представители старшего поколения."),
    (13, "Ветераны", "Ветераны труда, ветераны боевых действий и другие категории ветеранов."),
    (14, "Военнослужащие и участники СВО", "Военнослужащие, мобилизованные, участники СВО и участники боевых действий."),
    (15, "Люди в трудной жизненной ситуации", "Люди, находящиеся в трудной жизненной ситуации, малоимущие и социально уязвимые группы населения."),
    (16, "Люди с зависимостями", "Люди с алкогольной, наркотической и другими формами зависимости."),
    (17, "Люди без определенного места жительства", "Бездомные люди и лица без постоянного места проживания."),
    (18, "Медицинские пациенты и люди с хроническими заболеваниями", "Пациенты медицинских учреждений, люди с хроническими заболеваниями, ВИЧ-положительным статусом и нуждающиеся в реабилитации."),
    (19, "Мигранты и переселенцы", "Мигранты, иностранные граждане, беженцы и вынужденные переселенцы."),
    (20, "Лица в местах лишения свободы", "Осужденные, заключенные, лица в исправительных учреждениях и люди после освобождения."),
    (21, "Жители территорий и местных сообществ", "Жители городов, районов, муниципалитетов, регионов и локальных сообществ."),
    (22, "Жители сельских территорий", "Жители сел, деревень, поселков и сельских территорий."),
    (23, "Женщины", "Женщины и женские сообщества как самостоятельная целевая аудитория."),
    (24, "Педагоги и наставники", "Учителя, воспитатели, преподаватели, наставники и другие педагогические работники."),
    (25, "Специалисты социальной сферы", "Социальные работники, специалисты служб помощи, психологи, кураторы и специалисты сопровождения."),
    (26, "Специалисты и руководители", "Профессионалы различных отраслей, руководители организаций, управленцы и профильные специалисты."),
    (27, "Ученые и эксперты", "Ученые, исследователи, эксперты, аналитики и представители экспертного сообщества."),
    (28, "Волонтеры и общественные активисты", "Волонтеры, добровольцы, активисты и участники общественно полезной деятельности."),
    (29, "Представители НКО", "Сотрудники, руководители, активисты и участники некоммерческих организаций."),
    (30, "Предприниматели и самозанятые", "Предприниматели, представители бизнеса, самозанятые и начинающие предприниматели."),
    (31, "Культурные и творческие сообщества", "Деятели культуры, искусства, творческие коллективы, ремесленники, дизайнеры и представители креативных индустрий."),
    (32, "Спортсмены и участники ЗОЖ", "Спортсмены, физкультурники, участники спортивных секций и проектов здорового образа жизни."),
    (33, "Туристы", "Туристы, путешественники и участники туристических маршрутов и инициатив."),
    (34, "Читатели и библиотечная аудитория", "Читатели, посетители библиотек, любители чтения и участники литературных проектов."),
    (35, "Экологические сообщества", "Экологи, природоохранные активисты, участники экологических движений и инициатив."),
    (36, "СМИ и медиа", "Журналисты, редакторы, блогеры, сотрудники СМИ и представители медиа-сообщества."),
    (37, "Представители национальных, этнокультурных и казачьих сообществ", "Национальные общины, этнокультурные объединения, коренные народы и казачьи общества."),
    (38, "Широкая аудитория", "Население, граждане, жители региона или широкая общественность без выделения конкретной социальной группы."),
]

CATEGORY_SCHEMA = (
    "category_id bigint, category_name string, category_description string, "
    "keywords string"
)


def seed_categories(spark: SparkSession) -> DataFrame:
    """The 38 audience categories with empty keywords."""
    return spark.createDataFrame(
        [(i, name, desc, "") for i, name, desc in SEED_CATEGORIES], CATEGORY_SCHEMA
    )


def category_seed_report(seed: DataFrame, categories: DataFrame) -> DataFrame:
    """The seeded categories next to a stored category table.

    One row per category id in either: the seed's values, and whether the
    stored row has the same name and description (``in_table`` and
    ``matches_table``), so a drifted category list is caught before a load.
    """
    stored = categories.select(
        "category_id",
        F.col("category_name").alias("_t_name"),
        F.col("category_description").alias("_t_desc"),
        F.lit(True).alias("in_table"),
    )
    seeded = seed.withColumn("_in_seed", F.lit(True))
    joined = seeded.join(stored, "category_id", "full_outer")
    return joined.select(
        "category_id",
        "category_name",
        "category_description",
        "keywords",
        F.coalesce(F.col("_in_seed"), F.lit(False)).alias("in_seed"),
        F.coalesce(F.col("in_table"), F.lit(False)).alias("in_table"),
        (
            F.col("category_name").eqNullSafe(F.col("_t_name"))
            & F.col("category_description").eqNullSafe(F.col("_t_desc"))
        ).alias("matches_table"),
    )


def parsed_labels(labels: DataFrame) -> DataFrame:
    """One row per label row with its list parsed into sorted distinct ids."""
    return labels.select(
        "target_group_id",
        "target_groups",
        parse_labels("labels").alias("labels"),
    )


def _exploded(labels: DataFrame) -> DataFrame:
    return parsed_labels(labels).select(
        "target_group_id",
        "target_groups",
        F.explode("labels").alias("category_id"),
    )


def _known_ids(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("category_id").cast("int").alias("category_id")).distinct()


def label_reference_violations(labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Parsed ids missing from the category list, with the rows that use them."""
    return (
        _exploded(labels)
        .join(_known_ids(categories), "category_id", "left_anti")
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("category_id")
    )


def label_id_repeats(labels: DataFrame) -> DataFrame:
    """Target-group ids on more than one label row (repeated rows count)."""
    return check_unique(labels, ["target_group_id"])


def label_text_conflicts(labels: DataFrame) -> DataFrame:
    """Texts (NULL read as '') that occur under more than one id."""
    return (
        labels.select(
            F.coalesce(F.col("target_groups"), F.lit("")).alias("target_groups"),
            "target_group_id",
        )
        .groupBy("target_groups")
        .agg(F.countDistinct("target_group_id").alias("n_ids"))
        .where(F.col("n_ids") > 1)
    )


def assign_label_ids(labels: DataFrame) -> DataFrame:
    """Number label rows 1..N by (text, labels), NULLs first, for files
    that arrive without an id column; reruns give equal ids."""
    numbered = assign_row_ids(
        labels.select("target_groups", "labels"),
        [F.col("target_groups").asc_nulls_first(), F.col("labels").asc_nulls_first()],
        id_col="new_id",
    )
    return numbered.select("new_id", "target_groups", "labels")


def target_group_texts(labels: DataFrame, run_time: str) -> DataFrame:
    """The target-group table: id, text (NULL becomes '') and load time."""
    return labels.select(
        "target_group_id",
        F.coalesce(F.col("target_groups"), F.lit("")).alias("target_group_text"),
        F.lit(run_time).cast("timestamp_ntz").alias("created_at"),
    )


def target_group_category_links(labels: DataFrame, run_time: str) -> DataFrame:
    """Bridge rows: one per label row and parsed id, with source and time."""
    return _exploded(labels).select(
        "target_group_id",
        "category_id",
        F.lit(LABEL_SOURCE).alias("source"),
        F.lit(run_time).cast("timestamp_ntz").alias("created_at"),
    )


def audience_allocation_weights(labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Per target-group id: each known category with weight 1/n.

    ``n`` counts the id's known category ids over all its rows, repeats
    included; an id with none gets the catch-all member and weight 1.
    """
    known = _exploded(labels).join(_known_ids(categories), "category_id", "left_semi")
    counts = known.groupBy("target_group_id").agg(
        F.count(F.lit(1)).alias("n_categories")
    )
    members = known.select("target_group_id", "category_id").distinct()
    ids = labels.select("target_group_id").distinct()
    with_n = ids.join(counts, "target_group_id", "left").fillna(0, ["n_categories"])
    rows = with_n.join(members, "target_group_id", "left")
    return rows.select(
        "target_group_id",
        F.coalesce(F.col("category_id"), F.lit(OTHERS_ID)).cast("int").alias(
            "audience_category_id"
        ),
        allocation_weight("n_categories").alias("allocation_weight"),
        F.col("n_categories").cast("long").alias("n_categories"),
    )


def text_categories(labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Per distinct label row: its text (NULL as '') and each known category
    with the row's weight, or the catch-all member with weight 1.

    A row's ids are counted with a window over that row's own exploded ids,
    so the work per group is bounded by the length of one label list.
    """
    rows = labels.distinct().select(
        "target_group_id",
        "target_groups",
        "labels",
        parse_labels("labels").alias("_ids"),
    )
    known = _known_ids(categories).withColumn("_known", F.lit(True))
    exploded = rows.select(
        "target_group_id",
        "target_groups",
        "labels",
        F.explode_outer("_ids").alias("category_id"),
    ).join(known, "category_id", "left")
    per_row = Window.partitionBy("target_group_id", "target_groups", "labels")
    counted = exploded.withColumn("_n", F.count("_known").over(per_row))
    kept = counted.where(F.col("_known").isNotNull() | (F.col("_n") == 0)).select(
        "target_group_id",
        "target_groups",
        "labels",
        F.when(F.col("_n") == 0, F.lit(OTHERS_ID))
        .otherwise(F.col("category_id"))
        .cast("int")
        .alias("audience_category_id"),
        "_n",
    ).dropDuplicates()
    return kept.select(
        F.coalesce(F.col("target_groups"), F.lit("")).alias("target_groups"),
        "target_group_id",
        "audience_category_id",
        allocation_weight("_n").alias("allocation_weight"),
    )


def stored_text_categories(
    target_groups: DataFrame, links: DataFrame, categories: DataFrame
) -> DataFrame:
    """As ``text_categories``, from the tables that the label load has stored."""
    known = links.join(_known_ids(categories), "category_id", "left_semi").select(
        "target_group_id", "category_id"
    ).distinct()
    counts = known.groupBy("target_group_id").agg(F.count(F.lit(1)).alias("n"))
    found = known.join(counts, "target_group_id")
    return (
        target_groups.select("target_group_id", F.col("target_group_text").alias("target_groups"))
        .join(found, "target_group_id", "left")
        .select(
            "target_groups",
            "target_group_id",
            F.coalesce("category_id", F.lit(OTHERS_ID)).cast("int").alias("audience_category_id"),
            allocation_weight(F.coalesce("n", F.lit(0))).alias("allocation_weight"),
        )
    )
