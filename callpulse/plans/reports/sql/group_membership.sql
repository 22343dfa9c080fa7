SELECT ticker,
       first(group_no ORDER BY group_no DESC, group_name DESC) AS group_no,
       first(group_name ORDER BY group_no DESC, group_name DESC) AS group_name,
       count(DISTINCT group_name) - 1 AS overridden_groups
FROM group_members
GROUP BY ticker
