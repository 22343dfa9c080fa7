-- uses: group_membership
SELECT u.* EXCLUDE (topics), m.group_name FROM utterances u LEFT JOIN group_membership m ON m.ticker = u.ticker
