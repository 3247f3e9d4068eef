"""Plans that transform raw exports into a star schema: customers, sales, items, customer quality and a calendar."""
