-- The rule of each threshold file. A space in the pattern stands for optional white space.
SELECT file_name, modified_at, try_cast(p.priority AS INTEGER) AS priority, p.field AS scope_field,
       p.scope AS scope_value, p.metric, try_cast(p.bound AS DOUBLE) AS bound, p.guard <> '' AS keep_existing,
       p.text, p.id <> '' AS appends_id
FROM (
    SELECT *, regexp_extract(body, replace(
        '^(?: (?:package|import)\b[^\r\n]*[\r\n])* rule "([^"\\]*)_0" salience [+-]?\d+ no-loop false when '
        || '[$]j : JSONObject \( (alarm_id|task_type_name) != "([^"\\]*)" \) then \w+ \. halt \( \) ; end '
        || 'rule "([^"\\]*)_2" salience ([+-]?\d+) no-loop false when '
        || '[$]j : JSONObject \( [$]j \. containsKey \( "(\w+)" \) && (\w+) > ([+-]?\d+(?:\.\d+)?) '
        || '(?:&& (\w+) == "([^"\\]*)" )?(&& \( ! [$]j \. containsKey \( "alarm_info_detail" \) \) )?\) '
        || 'then [$]j \. put \( "alarm_info_detail" , "([^"\\]*)" (\+ [$]j \. getString \( "id" \) )?\) ; end \z',
        ' ', '\s*'),
        ['name', 'field', 'scope', 'name2', 'priority', 'metric', 'metric2', 'bound', 'field2', 'scope2', 'guard',
         'text', 'id']) AS p
    FROM rule_files
)
WHERE try_cast(p.priority AS INTEGER) IS NOT NULL AND p.name = p.name2 AND p.metric = p.metric2
  AND (p.field2 = '' OR (p.field2 = p.field AND p.scope2 = p.scope))
