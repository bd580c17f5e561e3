"""Column-level helpers. Every function returns a native Spark Column."""

from tillcraft.functions.columns import (
    bigrams, clip_at_zero, hashed_uniform, item_label, month_key, normalize_text,
    percent_fraction, satisfaction_pct, sentiment_label, strict_iso_date, strip_space,
    tokens, utc_day, weekday_monday0)
