FROM {{mart_fill_rate}}
