"""Reference Levenshtein distance for verifying the fuzzy join."""


def edit_distance(source, target):
    current_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, current_row = current_row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
    return current_row[-1]
