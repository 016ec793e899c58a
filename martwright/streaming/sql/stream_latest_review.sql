SELECT * RENAME (reviews AS reviews_seen) FROM latest_review
