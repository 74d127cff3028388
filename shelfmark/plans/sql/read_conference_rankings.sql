-- Conference ranking rows as text, no deduplication.
SELECT entry_id, title, acronym, rank AS rank_value, primary_for FROM conference_rankings
