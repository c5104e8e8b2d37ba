"""DataFrame operators: cleaning, gold summaries, data quality and inspection."""
