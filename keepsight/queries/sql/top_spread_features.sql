SELECT *, row_number() OVER (ORDER BY std DESC NULLS LAST, feature)::INTEGER AS spread_rank
FROM numeric_summary
QUALIFY spread_rank <= 12
