"""DataFrame operators: cleaning rules, duplicates, reports, KPIs and analyses."""
