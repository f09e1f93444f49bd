"""Study cohort extracts from the platform's tables."""
