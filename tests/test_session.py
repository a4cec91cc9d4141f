import pytest

from contactweave.functions.names import name_key
from contactweave.schema import ALT_PROFILES
from contactweave.session import RECOMMENDED_SETTINGS, apply_recommended_settings
from contactweave.sources.database import SETTINGS_PREFIX, session_database
from tests.helpers import assert_rows


@pytest.fixture
def machine_abroad(spark):
    """Switch the JVM to the Turkish locale (special casing rules for I) and a time zone with daylight saving time."""
    locale_cls = getattr(spark._jvm, "java.util.Locale")
    timezone_cls = getattr(spark._jvm, "java.util.TimeZone")
    original_locale = locale_cls.getDefault()
    original_timezone = timezone_cls.getDefault()
    locale_cls.setDefault(locale_cls.forLanguageTag("tr-TR"))
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/St_Johns"))
    yield
    locale_cls.setDefault(original_locale)
    timezone_cls.setDefault(original_timezone)


def test_recommended_settings_preserve_user_overrides(spark):
    session = spark.newSession()
    overrides = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "1m"}
    session.conf.set(*next(iter(overrides.items())))
    apply_recommended_settings(session)
    assert {
        name: session.conf.get(name) for name in RECOMMENDED_SETTINGS
    } == RECOMMENDED_SETTINGS | overrides


def test_cluster_requires_database_reachable_by_executors(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    session = spark.newSession()
    with pytest.raises(RuntimeError, match="all executors"):
        session_database(session)
    session.conf.set(SETTINGS_PREFIX + "url", "jdbc:postgresql:contacts")
    assert session_database(session).kind == "postgresql"


def test_name_key_is_locale_independent(spark, machine_abroad):
    names_df = spark.createDataFrame([("IVÉ",), ("İpek",)], "name string")
    assert_rows(names_df.select(name_key("name")), [("ivé",), ("i\u0307pek",)])
