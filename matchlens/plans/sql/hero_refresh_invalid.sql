-- A refresh from an invalid snapshot leaves the stored roster as it was.
SELECT id, name, localized_name, primary_attr, attack_type FROM heroes
