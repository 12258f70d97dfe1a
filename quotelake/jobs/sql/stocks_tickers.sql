SELECT DISTINCT ticker FROM daily_bars WHERE ticker IS NOT NULL
