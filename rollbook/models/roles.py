"""Role family inference for learners whose job title matches no rule."""

import unicodedata

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_COURSE, IS_LEARNER
from rollbook.functions.sql import aliased_columns, quoted
from rollbook.functions.totals import row_count, sum_of
from rollbook.models.training import fit_with_prior, with_smoothing_examples
from rollbook.operators.rules import UNSPECIFIED_ROLE, with_role
from rollbook.operators.skew import with_key_totals
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.scratch import materialize

NUM_HASHED_FEATURES = 2**14

# Maps English job terms to their stems in other widely used languages (lowercase, no accents).
GLOSSARY = {
    "developer": "entwickl developpeu desarrollad desenvolved sviluppat ontwikkel programist "
    "разработ программист 開発 开发 개발 مطور מפתח",
    "engineer": "ingenieur ingenier engenheir ingegner inzynier инженер エンジニア 工程师 엔지니어 مهندس",
    "security": "sicherheit securite seguridad seguranca sicurezza безопасн セキュリティ 安全 보안",
    "manager": "leiter directeu directric gerente responsab jefe kierownik руководител менеджер "
    "директор マネージャ 部長 经理 관리자 مدير",
    "architect": "architekt arquitect arquitet architett архитектор アーキテクト 架构师",
    "consultant": "berater conseiller consultor consulente консультант コンサルタント 顾问",
    "sales": "vertrieb ventes ventas vendas vendite продаж 営業 销售 영업",
    "executive": "geschaftsfuhr grunder fondateu fundador основател 社長 总裁",
    "support": "soporte suporte поддержк サポート 技术支持",
    "analyst": "analytiker analista analityk аналитик アナリスト 分析 분석 محلل",
}

_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def infer_missing_roles(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_confidence: float = 0.5
) -> DataFrame:
    """Suggest a role family for each external learner whose title is missing or matches no rule.

    Titles are stripped of accents and glossary terms are translated to English. A rule that matches
    the translated title takes precedence. Otherwise the role is predicted by a classifier trained
    on rule-labeled learners, using their courses and the character trigrams of their title, which
    are robust to typos. Each training example is included with and without its title, so the model
    also handles missing titles.

    Probabilities are averaged over learners with the same title, so they get the same prediction.
    ``confidence`` is the probability of the most likely family. ``suggested_role`` is null when it
    is below ``min_confidence``.
    """
    family_names = [family for family, _ in settings.role_rules]
    families_sql = f"array({quoted(*family_names)})"
    # Hash courses first to bound the size of the set collected for a shared login.
    courses_sql = f"collect_set(IF({HAS_COURSE}, '#' || pmod(hash(course), {NUM_HASHED_FEATURES}), NULL))"
    trigrams_sql = (
        "regexp_extract_all(ifnull(' ' || title || ' ', ''), '(?s)(?=(...)).')"
    )
    learners = materialize(
        rows.filter(IS_LEARNER)
        .groupBy("username")
        .agg(
            *aliased_columns(job_title="min_by(job_title, row_id)", courses=courses_sql)
        )
        .transform(with_role, settings=settings)
        .withColumn(
            "title",
            F.when(F.col("role") != UNSPECIFIED_ROLE, _translate_title("job_title")),
        )
    ).select(
        "*",
        *aliased_columns(
            label=f"array_position({families_sql}, role) - 1D",
            terms=f"courses || {trigrams_sql}",
        ),
    )

    labeled = learners.filter("label >= 0").selectExpr(
        "label", "explode(array(terms, courses))"
    )
    examples = with_smoothing_examples(labeled, labels=len(family_names))
    examples = examples.selectExpr(
        "label", "1 AS weight", "ifnull(col, array()) AS terms"
    )
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    model = fit_with_prior(hasher.transform(examples))
    unlabeled = learners.filter("label < 0").withColumnRenamed("role", "rule_role")
    rule_probs = F.expr(f"transform({families_sql}, family -> double(family = role))")
    model_probs = vector_to_array(F.col("probability"))
    predictions = materialize(
        with_role(
            model.transform(hasher.transform(unlabeled)), "title", settings
        ).select(
            *("username", "job_title", "rule_role"),
            F.expr("ifnull('title ' || title, 'user ' || username) AS pool"),
            F.when(F.col("role").isin(family_names), rule_probs)
            .otherwise(model_probs)
            .alias("chances"),
        )
    )
    prob_sums = {
        f"total_{i}": sum_of(f"chances[{i}]") for i in range(len(family_names))
    }
    top_family = F.expr(
        f"element_at({families_sql}, int(array_position(pooled, array_max(pooled))))"
    )
    return (
        with_key_totals(
            predictions,
            ["pool"],
            {**prob_sums, "members": row_count()},
            salt="username",
        )
        .withColumn("pooled", F.array(*prob_sums))
        .withColumn("confidence", F.expr("array_max(pooled) / members"))
        .withColumn(
            "suggested_role", F.when(F.col("confidence") >= min_confidence, top_family)
        )
        .select("username", "job_title", "rule_role", "suggested_role", "confidence")
    )


def _translate_title(title_col: str) -> Column:
    text = F.translate(F.lower(title_col), _ACCENTED, _UNACCENTED)
    for word, stems in GLOSSARY.items():
        text = F.regexp_replace(
            text, f"(?:{'|'.join(stems.split())})[a-zа-я]*", f" {word} "
        )
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
