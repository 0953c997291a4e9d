-- training labels and 'other' numbered from 0 in sorted order
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_id
FROM (SELECT label FROM training_examples UNION SELECT 'other')
