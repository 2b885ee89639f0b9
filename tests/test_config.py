import pytest

from pairgauge import DEFAULT_CONFIG, AuditConfig, ConfigError, MatchRule


def test_override_inherits_defaults_without_mutating_them():
    config = DEFAULT_CONFIG.override(er_table="trial", er_score_threshold=0.85)
    assert config == AuditConfig(
        er_table="trial", rule=MatchRule(er_score_threshold=0.85)
    )
    assert DEFAULT_CONFIG == AuditConfig()


def test_parses_comma_separated_column_lists():
    config = DEFAULT_CONFIG.override(
        key_columns=" target_primary_key,source_primary_key ,"
    )
    assert config.key_columns == ("target_primary_key", "source_primary_key")


def test_loads_settings_from_file(tmp_path):
    path = tmp_path / "audit.json"
    path.write_text(
        '{"city_score": 0.1, "exception_table": null, "exception_pairs": [["s", "t"]]}'
    )
    assert AuditConfig.from_file(path) == AuditConfig(
        rule=MatchRule(city_score=0.1),
        exception_table=None,
        exception_pairs=(("s", "t"),),
    )


def test_unreadable_file_raises_config_error(tmp_path):
    with pytest.raises(ConfigError, match="cannot read"):
        AuditConfig.from_file(tmp_path / "absent.json")


@pytest.mark.parametrize(
    "settings, complaint",
    [
        ({"treshold": 1}, "unknown settings: treshold"),
        ({"lookup": ""}, "lookup must name"),
        ({"selected_columns": "source_primary_key"}, "must include target_primary_key"),
        ({"selected_columns": "er_score,er_score"}, "twice"),
        ({"key_columns": "feed"}, "must include feed"),
        ({"exception_pairs": [("s",)]}, "a source key and a target key"),
        ({"one_sided_digits": 0}, "at least 1"),
        ({"rule": {"city_score": 0.1}}, "must be a MatchRule"),
    ],
)
def test_rejects_invalid_settings(settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        DEFAULT_CONFIG.override(**settings)
