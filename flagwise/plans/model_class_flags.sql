-- Each class of the saved models as four integer flags and the service's JSON record.
WITH c AS (SELECT class_a AS class FROM svm_models UNION SELECT class_b FROM svm_models)
SELECT CAST(class AS BIGINT) AS class,
       CAST((class >> 3) & 1 AS INTEGER) AS peer_work, CAST((class >> 2) & 1 AS INTEGER) AS reflection,
       CAST((class >> 1) & 1 AS INTEGER) AS additional_resources, CAST(class & 1 AS INTEGER) AS reminders,
       '{"Peer-Work":"' || ((class >> 3) & 1) || '","Reflection":"' || ((class >> 2) & 1) || '","Additional-Resources":"'
         || ((class >> 1) & 1) || '","Reminders":"' || (class & 1) || '"}' AS flags
FROM c
