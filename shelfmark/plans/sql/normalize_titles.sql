-- Comparison form of every journal name and ranking title: lower case, '&' as 'and',
-- tokens of a-z0-9 expanded once through the abbreviation table, single spaces.
WITH names AS (
    SELECT journal AS value FROM journal_articles WHERE journal IS NOT NULL
    UNION
    SELECT title FROM journal_rankings WHERE title IS NOT NULL
), expansions AS (
    SELECT MAP {
        'trans': 'transactions',
        'j': 'journal',
        'jrnl': 'journal',
        'inf': 'information',
        'comp': 'computer',
        'comput': 'computing',
        'knowl': 'knowledge',
        'eng': 'engineering',
        'sci': 'science',
        'tech': 'technology',
        'syst': 'systems',
        'conf': 'conference',
        'proc': 'proceedings',
        'int': 'international',
        'intl': 'international',
        'symp': 'symposium',
        'comm': 'communications',
        'commun': 'communications',
        'sec': 'security',
        'lett': 'letters',
        'math': 'mathematics',
        'ann': 'annals',
        'rev': 'review',
        'res': 'research',
        'appl': 'applied',
        'theor': 'theoretical',
        'softw': 'software',
        'netw': 'networks',
        'stat': 'statistics',
        'biol': 'biological',
        'med': 'medicine',
        'amer': 'american',
        'phys': 'physics',
        'chem': 'chemistry',
        'ind': 'industrial',
        'manuf': 'manufacturing',
        'auto': 'automation',
        'autom': 'automation',
        'mgmt': 'management',
        'educ': 'education',
        'psychol': 'psychology',
        'soc': 'society',
        'comb': 'combinatoria',
        'cybern': 'cybernetica',
        'emb': 'embedded',
        'fund': 'fundamenta',
        'informaticae': 'informaticae',
        'informatik': 'informatik',
        'numer': 'numerique',
        'ling': 'linguistic',
        'lit': 'literary',
        'automat': 'automation',
        'control': 'control',
        'instrum': 'instrumentation',
        'aero': 'aerospace',
        'neur': 'neural',
        'artif': 'artificial',
        'intell': 'intelligence',
        'alg': 'algorithms',
        'discr': 'discrete',
        'geom': 'geometry',
        'logic': 'logic',
        'anal': 'analysis',
        'graph': 'graphics',
        'vis': 'visualization',
        'simul': 'simulation',
        'model': 'modelling',
        'dist': 'distributed',
        'min': 'mining',
        'decis': 'decision',
        'exp': 'experimental',
        'pract': 'practice',
        'exper': 'experience',
        'lang': 'languages',
        'transl': 'translation'
    } AS m
)
SELECT value,
       array_to_string(
           list_transform(
               regexp_extract_all(replace(lower(value), '&', ' and '), '[a-z0-9]+'),
               lambda t: coalesce(m[t], t)),
           ' ') AS normalized
FROM names, expansions
