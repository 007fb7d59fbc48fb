SELECT * EXCLUDE (cells) FROM {validated_lines} WHERE reason IS NOT NULL
