SELECT * EXCLUDE (topics) FROM utterances WHERE ticker IN (SELECT ticker FROM group_members)
