"""Jobs that build and maintain the lake: landing, silver, gold and the warehouse."""
